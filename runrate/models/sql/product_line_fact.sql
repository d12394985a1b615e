WITH sums AS (
    SELECT account_id, product_line, date_month, sum(arr_usd::DECIMAL(38, 6)) AS arr
    FROM live
    WHERE account_id IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT account_id, product_line, min(date_month) AS lo, max(date_month) AS hi
    FROM sums
    GROUP BY ALL
),
months AS (
    SELECT
        s.*, c.date_month,
        coalesce(a.arr, 0) AS now,
        lag(coalesce(a.arr, 0), 1, 0) OVER (
            PARTITION BY s.account_id, s.product_line ORDER BY c.date_month
        ) AS prior
    FROM series s
    JOIN calendar c ON c.date_month BETWEEN lo AND hi
    LEFT JOIN sums a
        ON a.account_id = s.account_id
            AND a.date_month = c.date_month
            AND a.product_line IS NOT DISTINCT FROM s.product_line
)
SELECT
    account_id, product_line, date_month,
    now::DOUBLE AS monthly_arr,
    prior::DOUBLE AS previous_month_arr,
    CASE sign(now - prior)
        WHEN 0 THEN 'no_change'
        WHEN -1 THEN if(now = 0, 'churn', 'downgrade')
        ELSE if(prior > 0, 'upgrade', if(date_month = lo, 'new', 'reactivation'))
    END AS change_category
FROM months
