SELECT date_month, arr::DOUBLE AS monthly_arr, change_category
FROM fact
ORDER BY date_month
