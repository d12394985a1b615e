SELECT
    date_month,
    grouping(product_line, segment, sales_region)::INT AS grouping_level,
    product_line, segment, sales_region,
    sum(arr_usd) AS total_arr,
    count(DISTINCT account_id) AS paying_accounts
FROM live
LEFT JOIN accounts USING (account_id)
WHERE account_id IS NOT NULL AND arr_usd > 0
GROUP BY date_month, CUBE (product_line, segment, sales_region)
