WITH months AS (
    SELECT account_id, date_trunc('month', d)::DATE AS date_month, sum(arr_usd / 365) AS revenue
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS d FROM paid)
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY account_id ORDER BY date_month) AS cumulative_revenue
FROM months
