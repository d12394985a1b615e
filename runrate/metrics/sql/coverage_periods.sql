WITH covered AS (
    SELECT DISTINCT
        account_id,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS d
    FROM paid
),
runs AS (
    SELECT account_id, min(d) AS period_start, max(d) AS period_end
    FROM (
        SELECT *, d - (row_number() OVER (PARTITION BY account_id ORDER BY d))::INT AS run
        FROM covered
    )
    GROUP BY account_id, run
)
SELECT
    account_id, period_start, period_end,
    count(*) AS subscriptions,
    (period_start - lag(period_end) OVER (PARTITION BY account_id ORDER BY period_start) - 1)::INT
        AS gap_days
FROM runs
JOIN paid USING (account_id)
WHERE start_date BETWEEN period_start AND period_end
GROUP BY account_id, period_start, period_end
