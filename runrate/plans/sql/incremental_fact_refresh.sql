WITH usable AS (
    SELECT
        account_id,
        subscription_start_date AS s,
        subscription_end_date AS e,
        if(subscription_arr_usd < 0.001, 0, subscription_arr_usd)::DECIMAL(38, 6) AS amount
    FROM merged
    WHERE s <= e AND isfinite(subscription_arr_usd) AND subscription_arr_usd >= 0
),
months AS (
    SELECT
        unnest(
            range(date_trunc('month', min(s)), date_trunc('month', max(e)), INTERVAL 1 MONTH)
        )::DATE AS date_month
    FROM usable
),
sums AS (
    SELECT account_id, date_month, sum(amount) AS amount
    FROM usable
    JOIN months ON last_day(date_month) BETWEEN s AND e
    WHERE account_id IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT
        *,
        coalesce(amount, 0) AS now,
        coalesce(lag(amount) OVER (PARTITION BY account_id ORDER BY date_month), 0) AS prior
    FROM (SELECT account_id, min(date_month) AS lo, max(date_month) AS hi FROM sums GROUP BY ALL)
    JOIN months ON date_month BETWEEN lo AND hi
    LEFT JOIN sums USING (account_id, date_month)
)
SELECT
    account_id, date_month,
    now::DOUBLE AS monthly_arr,
    CASE sign(now - prior)
        WHEN 0 THEN 'no_change'
        WHEN -1 THEN if(now = 0, 'churn', 'downgrade')
        ELSE if(prior > 0, 'upgrade', if(date_month = lo, 'new', 'reactivation'))
    END AS change_category
FROM series
