WITH RECURSIVE terms AS (
    SELECT account_id, product_line, start_date, end_date, sum(arr_usd) AS term_arr
    FROM paid
    WHERE product_line IS NOT NULL
    GROUP BY ALL
),
linked AS MATERIALIZED (
    SELECT t.*, p.start_date AS old_start, p.end_date AS old_end
    FROM terms t
    LEFT JOIN terms p
        ON p.account_id = t.account_id
            AND p.product_line = t.product_line
            AND p.start_date < t.start_date
            AND p.end_date < t.end_date
            AND p.end_date BETWEEN t.start_date - 60 AND t.start_date + 30
    QUALIFY row_number() OVER (
        PARTITION BY t.account_id, t.product_line, t.start_date, t.end_date
        ORDER BY p.end_date DESC, p.start_date
    ) = 1
),
chains AS (
    SELECT
        account_id, product_line, start_date, end_date, term_arr,
        start_date AS origin_start,
        end_date AS origin_end,
        0 AS renewals,
        term_arr AS origin_arr
    FROM linked
    WHERE old_start IS NULL
    UNION ALL
    SELECT
        l.account_id, l.product_line, l.start_date, l.end_date, l.term_arr, origin_start,
        origin_end,
        renewals + 1,
        origin_arr
    FROM chains c
    JOIN linked l
        ON l.account_id = c.account_id
            AND l.product_line = c.product_line
            AND l.old_start = c.start_date
            AND l.old_end = c.end_date
)
SELECT * EXCLUDE origin_arr, term_arr / origin_arr AS arr_ratio
FROM chains
