WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT
            * REPLACE (
                CASE
                    WHEN subscription_arr_usd = 0 THEN 0
                    WHEN isnan(subscription_arr_usd) THEN 'nan'::DOUBLE
                    ELSE subscription_arr_usd
                END AS subscription_arr_usd
            )
        FROM raw_subscriptions
    )
),
counts AS (
    SELECT name, value, count(*) AS n
    FROM (UNPIVOT texts ON COLUMNS(*))
    GROUP BY ALL
),
missing AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM texts)
        ON COLUMNS(*)
        INTO NAME name VALUE null_count
)
SELECT
    name AS column_name,
    (SELECT count(*) FROM texts) AS row_count,
    null_count,
    count(value) AS distinct_count,
    coalesce(max(n), 0) AS top_count,
    max(length(value)::INT) FILTER (
        name IN ('subscription_id', 'subscription_product_line', 'subscription_status')
    ) AS max_length
FROM missing
LEFT JOIN counts USING (name)
GROUP BY name, null_count
