WITH latest AS (
    FROM subscription_fixes
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id ORDER BY submitted_at DESC, fix_id DESC
    ) = 1
),
fixed AS (
    SELECT
        account_id, subscription_id, fix_id, decision,
        coalesce(if(decision <> 'void', new_start_date, NULL), start_date) AS s,
        coalesce(if(decision <> 'void', new_end_date, NULL), end_date) AS e,
        coalesce(if(decision <> 'void', new_arr_usd, NULL), arr_usd) AS a
    FROM renamed
    LEFT JOIN latest USING (subscription_id)
    WHERE start_date > end_date OR arr_usd < 0
)
SELECT
    account_id, subscription_id, fix_id,
    CASE
        WHEN fix_id IS NULL THEN 'open'
        WHEN decision = 'void' THEN 'voided'
        WHEN s <= e AND isfinite(a) AND a >= 0 THEN 'released'
        ELSE 'still_invalid'
    END AS outcome,
    s AS start_date,
    e AS end_date,
    a AS arr_usd
FROM fixed
