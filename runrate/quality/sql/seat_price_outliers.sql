SELECT
    account_id, subscription_id, product_line,
    year(start_date)::INT AS start_year,
    arr_usd / subscription_quantity AS seat_price,
    median(seat_price) OVER (PARTITION BY product_line, start_year) AS peer_median,
    if(seat_price > peer_median, 'high', 'low') AS direction
FROM clean
WHERE arr_usd > 0 AND subscription_quantity > 0
QUALIFY seat_price > 10 * peer_median OR seat_price < peer_median / 10
