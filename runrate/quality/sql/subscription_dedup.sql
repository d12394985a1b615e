SELECT *, count(*) OVER (PARTITION BY subscription_id) AS copies
FROM clean
WHERE subscription_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subscription_id
    ORDER BY deal_close_date DESC, account_id DESC, subscription_quantity DESC, start_date DESC,
        end_date DESC, product_line DESC, status DESC, arr_usd DESC
) = 1
