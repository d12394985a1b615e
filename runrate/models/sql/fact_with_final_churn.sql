SELECT
    account_id, date_month,
    arr::DOUBLE AS monthly_arr,
    prior::DOUBLE AS previous_month_arr,
    change_category,
    false AS is_synthetic
FROM fact
UNION ALL
SELECT account_id, date_month, 0, prior::DOUBLE, 'churn', true
FROM grid
WHERE date_month > last_live AND prior > 0
