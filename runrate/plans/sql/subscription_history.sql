WITH marked AS (
    SELECT
        *,
        (
            account_id,
            subscription_quantity,
            subscription_deal_close_date,
            subscription_product_line,
            subscription_status,
            subscription_start_date,
            subscription_end_date,
            subscription_arr_usd
        ) AS content
    FROM unambiguous
    JOIN extract_dates USING (extract_date)
),
starts AS (
    SELECT
        *,
        lag(extract_date) OVER w IS DISTINCT FROM previous_date
            OR lag(content) OVER w IS DISTINCT FROM content AS is_new
    FROM marked
    WINDOW w AS (PARTITION BY subscription_id ORDER BY extract_date)
),
numbered AS (
    SELECT
        *,
        (count(*) FILTER (is_new) OVER (PARTITION BY subscription_id ORDER BY extract_date))::INT
            AS version_no
    FROM starts
)
SELECT
    account_id,
    COLUMNS('^subscription_'),
    version_no,
    min(extract_date) AS valid_from,
    last(next_date ORDER BY extract_date) AS valid_to
FROM numbered
GROUP BY ALL
