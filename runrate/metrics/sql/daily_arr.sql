WITH named AS (
    SELECT *, arr_usd::DECIMAL(38, 6) AS amount
    FROM clean
    WHERE account_id IS NOT NULL
),
all_days AS (
    SELECT unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY))::DATE AS arr_date
    FROM named
),
running AS (
    SELECT
        account_id, amount,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS arr_date
    FROM named
),
totals AS (
    SELECT
        arr_date,
        coalesce(sum(amount), 0) AS arr,
        count(account_id) AS subscriptions,
        count(DISTINCT account_id) FILTER (amount > 0) AS paying_accounts
    FROM all_days
    LEFT JOIN running USING (arr_date)
    GROUP BY arr_date
)
SELECT
    arr_date,
    arr::DOUBLE AS total_arr,
    subscriptions, paying_accounts,
    (arr - lag(arr, 1, 0) OVER (ORDER BY arr_date))::DOUBLE AS arr_change
FROM totals
