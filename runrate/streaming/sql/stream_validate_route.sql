SELECT
    change_id, route, subscription_id, account_id,
    if(is_clean AND arr_usd < 0.001, 0, arr_usd) AS arr_usd
FROM (
    SELECT
        *,
        unnest(
            [
                if(is_clean, 'clean', NULL),
                if(start_date > end_date, 'assert_valid_subscription_dates', NULL),
                if(arr_usd < 0, 'assert_no_negative_arr', NULL),
                if(is_clean OR start_date > end_date OR arr_usd < 0, NULL, 'unaccounted')
            ]
        ) AS route
    FROM change_rows
    WHERE op <> 'delete'
)
WHERE route IS NOT NULL
