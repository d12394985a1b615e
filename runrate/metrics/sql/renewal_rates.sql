WITH expiries AS (
    SELECT account_id, product_line, end_date, sum(arr_usd) AS arr
    FROM paid
    WHERE product_line IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        EXISTS (
            FROM paid r
            WHERE r.account_id = e.account_id
                AND r.product_line = e.product_line
                AND r.start_date BETWEEN e.end_date - 30 AND e.end_date + 60
                AND r.end_date > e.end_date
        ) AS is_renewed
    FROM expiries e
)
SELECT
    date_trunc('month', end_date)::DATE AS end_month,
    product_line,
    count(*) AS expiries,
    count(*) FILTER (is_renewed) AS renewed,
    sum(arr) AS arr_due,
    sum(if(is_renewed, arr, 0)) AS arr_renewed,
    arr_renewed / arr_due AS renewal_rate
FROM judged
GROUP BY 1, 2
