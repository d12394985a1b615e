SELECT
    m::DATE AS date_month,
    subscription_product_line AS product_line,
    count(*) AS subscriptions,
    sum(if(subscription_arr_usd < 0.001, 0, subscription_arr_usd)::DECIMAL(38, 6))::DOUBLE
        AS total_arr
FROM (
    SELECT
        *,
        unnest(
            generate_series(
                date_trunc('month', subscription_start_date),
                subscription_end_date,
                INTERVAL 1 MONTH
            )
        ) AS m
    FROM merged
    WHERE isfinite(subscription_arr_usd) AND subscription_arr_usd >= 0
)
WHERE last_day(m) BETWEEN subscription_start_date AND subscription_end_date
GROUP BY ALL
