WITH held AS (
    SELECT
        account_id, product_line, date_month,
        sum(arr_usd) AS arr,
        sum(subscription_quantity) AS seats
    FROM live
    WHERE arr_usd > 0 AND subscription_quantity > 0
    GROUP BY ALL
)
SELECT
    c.date_month, c.product_line,
    count(*) AS accounts,
    sum(p.seats)::BIGINT AS previous_seats,
    sum(c.seats)::BIGINT AS current_seats,
    sum(p.arr) AS previous_arr,
    sum(c.seats * p.arr / p.seats) AS arr_at_old_prices,
    sum(c.arr) AS current_arr
FROM held c
JOIN held p
    ON p.account_id = c.account_id
        AND p.product_line IS NOT DISTINCT FROM c.product_line
        AND p.date_month + INTERVAL 1 MONTH = c.date_month
GROUP BY ALL
