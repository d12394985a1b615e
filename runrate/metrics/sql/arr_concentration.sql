WITH ranked AS (
    SELECT
        *,
        row_number() OVER by_size AS place,
        sum(arr) OVER by_size - arr AS above,
        count(*) OVER in_month AS n,
        sum(arr) OVER in_month AS total,
        arr::DOUBLE / total::DOUBLE AS part
    FROM account_arr
    WHERE arr > 0
    WINDOW
        in_month AS (PARTITION BY date_month),
        by_size AS (PARTITION BY date_month ORDER BY arr DESC, account_id)
)
SELECT
    date_month,
    count(*) AS paying_accounts,
    max(part) AS largest_share,
    sum(part) FILTER (place <= ceil(n / 100)) AS top_percent_share,
    count(*) FILTER (above * 10 < total * 8) AS accounts_for_80_percent,
    sum(part * part) AS herfindahl
FROM ranked
GROUP BY date_month
