SELECT
    account_id, date_month,
    arr::DOUBLE AS monthly_arr,
    first_live AS first_active_month,
    prior::DOUBLE AS previous_month_arr
FROM fact
