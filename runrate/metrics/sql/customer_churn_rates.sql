SELECT
    date_month,
    count(*) FILTER (prior > 0) AS opening_customers,
    count(*) FILTER (date_month = first_paid) AS first_time,
    count(*) FILTER (arr > 0 AND prior = 0 AND date_month > first_paid) AS returned,
    count(*) FILTER (arr = 0 AND prior > 0) AS lost,
    count(*) FILTER (arr > 0) AS closing_customers,
    lost / nullif(opening_customers, 0) AS churn_rate
FROM grid
WHERE date_month BETWEEN (SELECT min(first_paid) FROM lifespans) AND (
    SELECT max(date_month) FROM account_arr WHERE arr > 0
)
GROUP BY date_month
