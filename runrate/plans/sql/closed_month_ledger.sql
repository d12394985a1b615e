WITH closed AS (
    SELECT extract_date, account_id, sum(arr_usd::DECIMAL(38, 6)) AS amount
    FROM clean_extract_rows
    WHERE account_id IS NOT NULL AND extract_date BETWEEN start_date AND end_date
    GROUP BY ALL
),
entries AS (
    SELECT
        *,
        coalesce(amount, 0) AS now,
        coalesce(lag(amount) OVER w, 0) AS earlier,
        count(*) FILTER (amount > 0) OVER w AS paid_closes
    FROM extract_dates
    CROSS JOIN (SELECT DISTINCT account_id FROM closed)
    LEFT JOIN closed USING (extract_date, account_id)
    WINDOW w AS (PARTITION BY account_id ORDER BY extract_date)
)
SELECT
    extract_date, account_id,
    now::DOUBLE AS closed_arr,
    earlier::DOUBLE AS previous_arr,
    CASE
        WHEN previous_date IS NULL THEN 'opening'
        WHEN now > 0 AND paid_closes = 1 THEN 'new'
        WHEN now = 0 THEN 'churn'
        WHEN earlier = 0 THEN 'reactivation'
        WHEN now > earlier THEN 'upgrade'
        WHEN now < earlier THEN 'downgrade'
        ELSE 'no_change'
    END AS movement
FROM entries
WHERE now > 0 OR earlier > 0
