WITH earlier AS (
    SELECT u.* REPLACE (next_date AS extract_date), true AS present
    FROM unambiguous u
    JOIN extract_dates USING (extract_date)
    WHERE next_date IS NOT NULL
),
later AS (
    SELECT u.*, true AS present
    FROM unambiguous u
    JOIN extract_dates USING (extract_date)
    WHERE previous_date IS NOT NULL
)
SELECT
    extract_date, subscription_id,
    CASE
        WHEN o.present IS NULL THEN 'added'
        WHEN n.present IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    if(
        change_type = 'changed',
        concat_ws(
            ',',
            if(o.account_id IS DISTINCT FROM n.account_id, 'account_id', NULL),
            if(
                o.subscription_quantity IS DISTINCT FROM n.subscription_quantity,
                'subscription_quantity',
                NULL
            ),
            if(
                o.subscription_deal_close_date IS DISTINCT FROM n.subscription_deal_close_date,
                'subscription_deal_close_date',
                NULL
            ),
            if(
                o.subscription_product_line IS DISTINCT FROM n.subscription_product_line,
                'subscription_product_line',
                NULL
            ),
            if(
                o.subscription_status IS DISTINCT FROM n.subscription_status,
                'subscription_status',
                NULL
            ),
            if(
                o.subscription_start_date IS DISTINCT FROM n.subscription_start_date,
                'subscription_start_date',
                NULL
            ),
            if(
                o.subscription_end_date IS DISTINCT FROM n.subscription_end_date,
                'subscription_end_date',
                NULL
            ),
            if(
                o.subscription_arr_usd IS DISTINCT FROM n.subscription_arr_usd,
                'subscription_arr_usd',
                NULL
            )
        ),
        NULL
    ) AS changed_columns,
    o.subscription_arr_usd AS old_arr,
    n.subscription_arr_usd AS new_arr
FROM earlier o
FULL JOIN later n USING (extract_date, subscription_id)
WHERE changed_columns IS DISTINCT FROM ''
