SELECT subscription_id, count(*) AS n_records
FROM clean
WHERE subscription_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
