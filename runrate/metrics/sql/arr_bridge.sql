WITH moves AS (
    SELECT
        *,
        arr - prior AS change,
        CASE
            WHEN date_month = first_live THEN 'new'
            WHEN date_month > last_live THEN 'lapsed'
            WHEN arr = 0 THEN 'churn'
            WHEN prior = 0 THEN 'reactivation'
            WHEN arr > prior THEN 'upgrade'
            ELSE 'downgrade'
        END AS kind
    FROM grid
    WHERE date_month BETWEEN (
        SELECT min(first_live) FROM lifespans
    ) AND (SELECT max(last_live) FROM lifespans)
)
SELECT
    date_month,
    sum(prior)::DOUBLE AS opening_arr,
    sum(if(kind = 'new', change, 0))::DOUBLE AS new_arr,
    sum(if(kind = 'reactivation', change, 0))::DOUBLE AS reactivation_arr,
    sum(if(kind = 'upgrade', change, 0))::DOUBLE AS upgrade_arr,
    sum(if(kind = 'downgrade', change, 0))::DOUBLE AS downgrade_arr,
    sum(if(kind = 'churn', change, 0))::DOUBLE AS churn_arr,
    sum(if(kind = 'lapsed', change, 0))::DOUBLE AS lapsed_arr,
    sum(arr)::DOUBLE AS closing_arr
FROM moves
GROUP BY date_month
