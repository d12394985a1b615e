WITH counts(check_name, severity, failures) AS (
    SELECT 'assert_valid_subscription_dates', 'warn', count(*)
    FROM renamed
    WHERE start_date > end_date
    UNION ALL
    SELECT 'assert_no_negative_arr', 'warn', count(*)
    FROM renamed
    WHERE arr_usd < 0
    UNION ALL
    SELECT 'not_null_' || name, 'error', value
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE deal_close_date)) FROM clean)
            ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'unique_subscription_id', 'error', count(subscription_id)
    FROM (SELECT subscription_id FROM clean GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values_product_line', 'error', count(DISTINCT product_line)
    FROM clean
    WHERE product_line NOT IN ('Desktop', 'Verify', 'Web')
    UNION ALL
    SELECT 'accepted_values_status', 'error', count(DISTINCT status)
    FROM clean
    WHERE status NOT IN ('active', 'expired')
    UNION ALL
    SELECT 'non_negative_arr_usd', 'error', count(*)
    FROM clean
    WHERE arr_usd < 0
)
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM counts
