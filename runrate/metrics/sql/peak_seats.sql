WITH daily AS (
    SELECT account_id, product_line, d, sum(subscription_quantity)::BIGINT AS seats
    FROM (
        SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS d
        FROM clean
    )
    WHERE account_id IS NOT NULL AND subscription_quantity > 0
    GROUP BY ALL
)
SELECT
    account_id, product_line,
    seats AS peak_seats,
    min(d) AS peak_date,
    count(*)::INT AS days_at_peak
FROM (FROM daily QUALIFY seats = max(seats) OVER (PARTITION BY account_id, product_line))
GROUP BY ALL
