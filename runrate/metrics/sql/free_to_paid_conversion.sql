WITH dated AS (
    SELECT *, min(start_date) OVER (PARTITION BY account_id) AS entered
    FROM clean
    WHERE account_id IS NOT NULL
),
trials AS (
    SELECT entered, min(start_date) FILTER (arr_usd > 0) - entered AS days_to_pay
    FROM dated
    GROUP BY account_id, entered
    HAVING max(arr_usd) FILTER (start_date = entered) = 0
)
SELECT
    date_trunc('month', entered)::DATE AS trial_month,
    count(*) AS accounts,
    count(days_to_pay) AS converted,
    count(*) FILTER (days_to_pay <= 90) AS converted_in_90_days,
    count(days_to_pay) / count(*) AS conversion_rate,
    median(days_to_pay)::DOUBLE AS median_days
FROM trials
GROUP BY 1
