SELECT
    date_month AS latest_month,
    sum(arr)::DOUBLE AS current_arr,
    count(*) FILTER (arr > 0) AS current_customers
FROM account_arr
GROUP BY date_month
ORDER BY date_month DESC
LIMIT 1
