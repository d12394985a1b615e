FROM (
    SELECT 'assert_valid_subscription_dates' AS quarantine_reason, count(*) AS records
    FROM renamed
    WHERE start_date > end_date
    UNION ALL
    SELECT 'assert_no_negative_arr', count(*)
    FROM renamed
    WHERE arr_usd < 0
)
WHERE records > 0
ORDER BY records DESC
