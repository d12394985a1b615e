SELECT 'account_id' AS column_name, *
FROM clean
WHERE account_id IS NULL
UNION ALL
SELECT 'subscription_id', *
FROM clean
WHERE subscription_id IS NULL
UNION ALL
SELECT 'subscription_quantity', *
FROM clean
WHERE subscription_quantity IS NULL
UNION ALL
SELECT 'product_line', *
FROM clean
WHERE product_line IS NULL
UNION ALL
SELECT 'status', *
FROM clean
WHERE status IS NULL
