WITH pairs AS (
    SELECT *, lag(arr, 12) OVER (PARTITION BY account_id ORDER BY date_month) AS base
    FROM grid
)
SELECT
    date_month,
    count(*) AS base_accounts,
    sum(base)::DOUBLE AS base_arr,
    sum(arr)::DOUBLE / base_arr AS net_retention,
    sum(least(arr, base))::DOUBLE / base_arr AS gross_retention,
    count(*) FILTER (arr > 0) / count(*) AS customer_retention
FROM pairs
WHERE base > 0
GROUP BY date_month
