WITH pairs AS (
    SELECT
        *,
        lag(op) OVER w AS old_op,
        lag(account_id) OVER w AS old_account,
        lag(arr_usd) OVER w AS old_arr
    FROM change_rows
    WINDOW w AS (PARTITION BY subscription_id ORDER BY changed_at, change_id)
)
SELECT
    change_id, subscription_id,
    old_account AS account_id,
    changed_at,
    if(op = 'delete', 'deleted', 'cut') AS alert_kind,
    old_arr,
    if(op = 'delete', NULL, arr_usd) AS new_arr
FROM pairs
WHERE old_op <> 'delete'
    AND isfinite(old_arr)
    AND old_arr >= 0.001
    AND (op = 'delete' OR (isfinite(arr_usd) AND arr_usd <= old_arr / 2))
