SELECT
    account_id, date_month,
    arr::DOUBLE AS monthly_arr,
    prior::DOUBLE AS previous_month_arr,
    (arr - prior)::DOUBLE AS arr_change,
    arr > 0 AS is_active,
    change_category
FROM fact
