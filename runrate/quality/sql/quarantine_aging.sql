WITH failures AS (
    SELECT 'assert_valid_subscription_dates' AS quarantine_reason, *
    FROM extract_rows
    WHERE start_date > end_date
    UNION ALL
    SELECT 'assert_no_negative_arr', *
    FROM extract_rows
    WHERE arr_usd < 0
),
cases AS (
    SELECT
        subscription_id, quarantine_reason,
        min(extract_date) AS first_failed,
        max(extract_date) AS last_failed,
        count(DISTINCT extract_date)::INT AS extracts_failed
    FROM failures
    WHERE subscription_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    c.*,
    CASE
        WHEN last_failed = latest THEN 'open'
        WHEN EXISTS (
            FROM extract_rows e
            WHERE e.subscription_id = c.subscription_id AND e.extract_date = latest
        )
            THEN 'repaired'
        ELSE 'gone'
    END AS state,
    if(last_failed = latest, latest - first_failed, NULL)::INT AS age_days
FROM cases c, (SELECT max(extract_date) AS latest FROM extract_dates)
