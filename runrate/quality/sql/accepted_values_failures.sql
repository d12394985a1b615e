SELECT 'product_line' AS column_name, product_line AS found_value, count(*) AS n_records
FROM clean
WHERE product_line NOT IN ('Desktop', 'Verify', 'Web')
GROUP BY product_line
UNION ALL
SELECT 'status', status, count(*)
FROM clean
WHERE status NOT IN ('active', 'expired')
GROUP BY status
