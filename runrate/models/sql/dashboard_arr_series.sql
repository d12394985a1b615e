SELECT date_month, coalesce(sum(arr), 0)::DOUBLE AS monthly_arr, count(account_id) AS accounts
FROM calendar
LEFT JOIN fact USING (date_month)
WHERE date_month BETWEEN (
    SELECT min(first_live) FROM lifespans
) AND (SELECT max(last_live) FROM lifespans)
GROUP BY date_month
ORDER BY date_month
