SELECT
    account_id, raw_rows,
    count(start_date) AS clean_rows,
    min(start_date) AS first_start,
    max(end_date) AS last_end
FROM (
    SELECT account_id, count(*) AS raw_rows
    FROM renamed
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN clean USING (account_id)
WHERE account_id NOT IN (SELECT account_id FROM accounts)
GROUP BY ALL
