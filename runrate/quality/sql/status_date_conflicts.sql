SELECT
    extract_date, account_id, subscription_id, end_date, arr_usd,
    CASE
        WHEN status = 'active' AND end_date < extract_date THEN 'active_but_ended'
        WHEN status = 'expired' AND end_date >= extract_date THEN 'expired_but_running'
    END AS conflict_kind,
    abs(end_date - extract_date)::INT AS days_off
FROM clean_extract_rows
WHERE conflict_kind IS NOT NULL
