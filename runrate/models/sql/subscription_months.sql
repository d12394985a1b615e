SELECT account_id, subscription_id, product_line, arr_usd, date_month FROM live
