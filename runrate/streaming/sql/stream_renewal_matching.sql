SELECT
    change_id, subscription_id, account_id,
    changed_at AS expired_at,
    (
        SELECT min(r.changed_at)
        FROM change_rows r
        WHERE r.op = 'insert'
            AND r.account_id = e.account_id
            AND r.product_line = e.product_line
            AND r.end_date > e.end_date
            AND r.changed_at BETWEEN e.changed_at - INTERVAL 720 HOUR
                AND e.changed_at + INTERVAL 720 HOUR
    ) AS renewed_at
FROM change_rows e
WHERE op = 'update'
    AND status = 'expired'
    AND account_id IS NOT NULL
    AND product_line IS NOT NULL
    AND end_date IS NOT NULL
