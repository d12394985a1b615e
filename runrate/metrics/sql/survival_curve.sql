WITH spells AS (
    SELECT l.account_id, first_paid, min(m::DATE) FILTER (coalesce(arr, 0) = 0) AS ended
    FROM (
        SELECT *, unnest(generate_series(first_paid, DATE '2025-12-01', INTERVAL 1 MONTH)) AS m
        FROM lifespans
    ) l
    LEFT JOIN account_arr a ON a.account_id = l.account_id AND a.date_month = m
    GROUP BY ALL
),
exits AS (
    SELECT
        segment,
        date_diff('month', first_paid, coalesce(ended, DATE '2025-12-01'))::INT AS duration_months,
        count(ended) AS churned,
        count(*) - count(ended) AS censored
    FROM spells
    LEFT JOIN accounts USING (account_id)
    GROUP BY ALL
),
risks AS (
    SELECT
        segment, duration_months,
        (sum(churned + censored) OVER (PARTITION BY segment ORDER BY duration_months DESC))::BIGINT
            AS at_risk,
        churned, censored
    FROM exits
)
SELECT
    *,
    product(1 - churned / at_risk) OVER (PARTITION BY segment ORDER BY duration_months) AS survival
FROM risks
