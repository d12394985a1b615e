WITH months AS (
    SELECT
        extract_date AS source,
        account_id,
        m::DATE AS date_month,
        sum(arr_usd::DECIMAL(38, 6)) AS arr
    FROM (
        SELECT
            *,
            unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))
                AS m
        FROM clean_extract_rows
    )
    WHERE account_id IS NOT NULL AND last_day(m) <= end_date
    GROUP BY ALL
)
SELECT
    extract_date, account_id, date_month,
    sum(if(source = previous_date, arr, 0))::DOUBLE AS old_arr,
    sum(if(source = extract_date, arr, 0))::DOUBLE AS new_arr
FROM extract_dates
JOIN months ON source IN (previous_date, extract_date)
WHERE last_day(date_month) <= previous_date
GROUP BY extract_date, account_id, date_month
HAVING old_arr <> new_arr
