SELECT
    account_id,
    first_live AS first_active_month,
    last_live AS last_active_month,
    first_paid AS first_paid_month,
    (count(*) FILTER (arr > 0))::INT AS paid_months,
    (count(*) FILTER (arr > 0 AND prior = 0))::INT AS paid_spells,
    max(arr)::DOUBLE AS peak_arr,
    first(date_month ORDER BY arr DESC, date_month) AS peak_month,
    sum(arr)::DOUBLE / 12 AS lifetime_revenue
FROM fact
GROUP BY ALL
