SELECT
    'assert_deal_close_before_start' AS quarantine_reason,
    *,
    (deal_close_date - start_date)::INT AS days_late,
    coalesce(start_date <= end_date AND isfinite(arr_usd) AND arr_usd >= 0, false) AS still_staged
FROM renamed
WHERE deal_close_date > start_date
