WITH pauses AS (
    SELECT
        *,
        changed_at > lag(changed_at) OVER (
            PARTITION BY account_id ORDER BY changed_at
        ) + INTERVAL 30 MINUTE AS is_new
    FROM change_rows
    WHERE account_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (is_new) OVER (PARTITION BY account_id ORDER BY changed_at) AS session_no
    FROM pauses
)
SELECT
    account_id,
    min(changed_at) AS session_start,
    max(changed_at) AS session_end,
    count(*) AS changes,
    count(DISTINCT subscription_id) AS subscriptions,
    sum(if(op = 'insert' AND is_clean AND arr_usd >= 0.001, arr_usd, 0)) AS inserted_arr
FROM numbered
GROUP BY account_id, session_no
