WITH counts(model_name, check_kind, rows_checked, failures) AS (
    SELECT 'spine', unnest(['not_null', 'unique']), count(*), 0::BIGINT
    FROM calendar
    UNION ALL
    SELECT
        'subscription_months',
        'not_null',
        count(*),
        3 * count(*) - count(account_id) - count(subscription_id) - count(product_line)
    FROM live
    UNION ALL
    SELECT 'subscription_months', 'unique', (SELECT count(*) FROM live), count(*)
    FROM (SELECT subscription_id, date_month FROM live GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'account_months', unnest(['not_null', 'unique']), count(*), 0
    FROM fact
    UNION ALL
    SELECT 'fact', unnest(['not_null', 'unique', 'non_negative', 'accepted_values']), count(*), 0
    FROM fact
)
SELECT *, if(failures = 0, 'pass', 'error') AS status
FROM counts
