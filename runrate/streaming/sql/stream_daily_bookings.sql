SELECT
    changed_at::DATE AS booking_date,
    product_line,
    count(*) AS subscriptions,
    count(DISTINCT account_id) AS accounts,
    sum(if(arr_usd < 0.001, 0, arr_usd)) AS booked_arr
FROM change_rows
WHERE op = 'insert' AND is_clean AND received_at <= changed_at + INTERVAL 24 HOUR
GROUP BY ALL
