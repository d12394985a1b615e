SELECT 'assert_valid_subscription_dates' AS quarantine_reason, *
FROM renamed
WHERE start_date > end_date
UNION ALL
SELECT 'assert_no_negative_arr', *
FROM renamed
WHERE arr_usd < 0
