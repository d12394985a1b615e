WITH lines AS (
    SELECT
        account_id, product_line,
        (date_month + to_months(shift))::DATE AS date_month,
        sum(if(shift = 0, arr_usd, 0)::DECIMAL(38, 6)) AS now,
        sum(if(shift = 1, arr_usd, 0)::DECIMAL(38, 6)) AS earlier
    FROM live, (VALUES (0), (1)) t(shift)
    GROUP BY 1, 2, 3
)
SELECT
    date_month, product_line,
    CASE
        WHEN earlier = 0 THEN 'cross_sell'
        WHEN now = 0 THEN 'dropped'
        WHEN now > earlier THEN 'upsell'
        ELSE 'downsell'
    END AS movement,
    count(*) AS accounts,
    sum(now - earlier)::DOUBLE AS arr_change
FROM lines
JOIN grid USING (account_id, date_month)
WHERE arr > 0 AND prior > 0 AND now <> earlier
GROUP BY ALL
