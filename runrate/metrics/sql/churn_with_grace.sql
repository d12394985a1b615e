SELECT
    g.account_id, g.date_month,
    g.prior::DOUBLE AS lost_arr,
    min(r.date_month) AS return_month,
    arg_min(r.arr, r.date_month)::DOUBLE AS return_arr,
    CASE
        WHEN return_month IS NULL THEN 'lost'
        WHEN return_month <= g.date_month + INTERVAL 2 MONTH THEN 'late_renewal'
        ELSE 'won_back'
    END AS verdict
FROM (FROM grid WHERE arr = 0 AND prior > 0) g
LEFT JOIN account_arr r ON r.account_id = g.account_id AND r.date_month > g.date_month AND r.arr > 0
GROUP BY g.account_id, g.date_month, g.prior
