WITH mixes AS (
    SELECT date_month, sum(arr_usd) AS arr, string_agg(DISTINCT line, '+' ORDER BY line) AS mix
    FROM (
        SELECT *, if(product_line IN ('Desktop', 'Verify', 'Web'), product_line, 'other') AS line
        FROM live
    )
    WHERE account_id IS NOT NULL AND arr_usd > 0
    GROUP BY date_month, account_id
)
SELECT
    date_month, mix,
    count(*) AS accounts,
    sum(arr) AS total_arr,
    count(*) / sum(count(*)) OVER (PARTITION BY date_month) AS account_share
FROM mixes
GROUP BY date_month, mix
