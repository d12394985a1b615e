SELECT
    date_month,
    if(arr > prior, 'gain', 'loss') AS direction,
    (
        row_number() OVER (
            PARTITION BY date_month, direction ORDER BY abs(arr - prior) DESC, account_id
        )
    )::INT AS place,
    account_id,
    arr::DOUBLE AS monthly_arr,
    (arr - prior)::DOUBLE AS arr_change
FROM grid
WHERE arr <> prior
QUALIFY place <= 10
