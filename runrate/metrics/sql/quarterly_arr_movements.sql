WITH quarters AS (
    SELECT
        date_trunc('quarter', date_month)::DATE AS quarter_start,
        arr,
        lag(arr, 1, 0) OVER w AS earlier,
        count(*) FILTER (arr > 0) OVER w AS paid_quarters
    FROM grid
    WHERE month(date_month) % 3 = 0
    WINDOW w AS (PARTITION BY account_id ORDER BY date_month)
)
SELECT
    quarter_start,
    CASE
        WHEN arr > 0 AND paid_quarters = 1 THEN 'new'
        WHEN earlier = 0 THEN 'reactivation'
        WHEN arr = 0 THEN 'churn'
        WHEN arr > earlier THEN 'upgrade'
        WHEN arr < earlier THEN 'downgrade'
        ELSE 'no_change'
    END AS movement,
    count(*) AS accounts,
    sum(arr - earlier)::DOUBLE AS arr_change,
    sum(arr)::DOUBLE AS closing_arr
FROM quarters
WHERE arr > 0 OR earlier > 0
GROUP BY ALL
