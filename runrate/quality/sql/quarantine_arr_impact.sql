WITH hidden AS (
    SELECT account_id, arr_usd, m::DATE AS date_month
    FROM renamed, unnest(
        generate_series(date_trunc('month', end_date), start_date, INTERVAL 1 MONTH)
    ) t(m)
    WHERE account_id IS NOT NULL
        AND isfinite(arr_usd)
        AND arr_usd >= 0.001
        AND start_date > end_date
        AND last_day(m) <= start_date
),
seen AS (
    SELECT
        *,
        EXISTS (
            FROM paid p
            WHERE p.account_id = h.account_id
                AND last_day(h.date_month) BETWEEN p.start_date AND p.end_date
        ) AS is_visible
    FROM hidden h
)
SELECT
    date_month,
    count(*) AS hidden_rows,
    sum(arr_usd) AS hidden_arr,
    count(DISTINCT account_id) AS accounts,
    count(DISTINCT account_id) FILTER (NOT is_visible) AS accounts_at_zero
FROM seen
GROUP BY date_month
