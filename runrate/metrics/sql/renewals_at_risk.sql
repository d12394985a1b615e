WITH running AS (
    SELECT
        *,
        sum(arr_usd) OVER (PARTITION BY account_id) AS whole,
        (end_date - DATE '2025-12-31')::INT AS days_left
    FROM paid
    WHERE product_line IS NOT NULL AND DATE '2025-12-31' BETWEEN start_date AND end_date
)
SELECT
    account_id, product_line, end_date,
    count(*) AS subscriptions,
    sum(arr_usd) AS expiring_arr,
    days_left,
    sum(arr_usd) / max(whole) AS share_of_account
FROM running e
WHERE days_left BETWEEN 1 AND 90
    AND NOT EXISTS (
        FROM paid r
        WHERE r.account_id = e.account_id
            AND r.product_line = e.product_line
            AND r.start_date BETWEEN e.end_date - 30 AND e.end_date + 60
            AND r.end_date > e.end_date
    )
GROUP BY ALL
