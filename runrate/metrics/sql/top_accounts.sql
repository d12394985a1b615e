WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY date_month ORDER BY arr DESC, account_id) AS place,
        sum(arr) OVER (PARTITION BY date_month) AS total
    FROM account_arr
    WHERE arr > 0
)
SELECT
    r.date_month,
    r.place::INT AS place,
    r.account_id, account_name,
    r.arr::DOUBLE AS monthly_arr,
    r.arr::DOUBLE / r.total::DOUBLE AS arr_share,
    p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.account_id = r.account_id AND p.date_month + INTERVAL 1 MONTH = r.date_month
LEFT JOIN accounts a ON a.account_id = r.account_id
WHERE r.place <= 10
