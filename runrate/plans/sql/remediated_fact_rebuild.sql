WITH latest AS (
    FROM subscription_fixes
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id ORDER BY submitted_at DESC, fix_id DESC
    ) = 1
),
fixed AS (
    SELECT
        account_id,
        coalesce(new_start_date, start_date) AS s,
        coalesce(new_end_date, end_date) AS e,
        coalesce(new_arr_usd, arr_usd) AS a
    FROM renamed r
    LEFT JOIN latest f
        ON f.subscription_id = r.subscription_id
        AND decision <> 'void'
        AND (start_date > end_date OR arr_usd < 0)
    WHERE s <= e AND isfinite(a) AND a >= 0
),
months AS (
    SELECT
        unnest(
            range(date_trunc('month', min(s)), date_trunc('month', max(e)), INTERVAL 1 MONTH)
        )::DATE AS date_month
    FROM fixed
),
corrected AS (
    SELECT account_id, date_month, sum(if(a < 0.001, 0, a)::DECIMAL(38, 6)) AS amount
    FROM fixed
    JOIN months ON last_day(date_month) BETWEEN s AND e
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    account_id, date_month,
    coalesce(arr, 0)::DOUBLE AS arr_before,
    amount::DOUBLE AS arr_after,
    CASE WHEN arr IS NULL THEN 'month_added' WHEN arr = 0 THEN 'zero_lifted' ELSE 'raised' END AS effect
FROM corrected
LEFT JOIN fact USING (account_id, date_month)
WHERE amount <> coalesce(arr, 0)
