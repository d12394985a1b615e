SELECT
    account_id, subscription_id, start_date, end_date, arr_usd,
    CASE
        WHEN account_id IS NULL THEN 'no_account'
        WHEN last_day(start_date) > end_date THEN 'no_month_end'
        WHEN start_date >= horizon THEN 'last_month_only'
    END AS reason
FROM clean, bounds
WHERE arr_usd > 0 AND reason IS NOT NULL
