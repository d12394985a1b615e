WITH fates AS (
    SELECT
        account_id,
        CASE
            WHEN start_date > end_date AND arr_usd < 0 THEN ['both_rules', 'quarantine']
            WHEN start_date > end_date THEN ['inverted_dates', 'quarantine']
            WHEN arr_usd < 0 THEN ['negative_arr', 'quarantine']
            WHEN start_date IS NULL OR end_date IS NULL THEN ['missing_date', 'unaccounted']
            WHEN arr_usd IS NULL OR NOT isfinite(arr_usd) THEN ['unusable_arr', 'unaccounted']
            WHEN arr_usd < 0.001 THEN ['free', 'staged']
            ELSE ['paid', 'staged']
        END AS verdict
    FROM renamed
)
SELECT
    verdict[1] AS fate,
    verdict[2] AS destination,
    count(*) AS row_count,
    count(DISTINCT account_id) AS accounts
FROM fates
GROUP BY ALL
