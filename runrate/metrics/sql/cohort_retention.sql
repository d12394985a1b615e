WITH ages AS (
    SELECT
        first_paid AS cohort_month,
        date_diff('month', first_paid, date_month)::INT AS age_months,
        count(*) AS cohort_accounts,
        count(*) FILTER (arr > 0) AS paying_accounts,
        sum(arr)::DOUBLE AS cohort_arr
    FROM grid
    WHERE date_month >= first_paid
    GROUP BY ALL
)
SELECT
    *,
    cohort_arr / first(cohort_arr) OVER (PARTITION BY cohort_month ORDER BY age_months)
        AS arr_ratio
FROM ages
