WITH warnings AS (
    SELECT
        extract_date,
        count(*) FILTER (start_date > end_date) + count(*) FILTER (arr_usd < 0) AS warn_rows
    FROM extract_rows
    GROUP BY ALL
),
errors AS (
    SELECT
        extract_date,
        list_sum(
            [
                count(account_id) < count(*),
                count(subscription_id) < count(*),
                count(subscription_quantity) < count(*),
                count(product_line) < count(*),
                count(status) < count(*),
                count(DISTINCT subscription_id) < count(subscription_id),
                count(*) FILTER (product_line NOT IN ('Desktop', 'Verify', 'Web')) > 0,
                count(*) FILTER (status NOT IN ('active', 'expired')) > 0
            ]::INT[]
        ) AS failed
    FROM clean_extract_rows
    GROUP BY extract_date
),
months AS (
    SELECT
        extract_date,
        unnest(
            range(
                date_trunc('month', min(start_date)),
                date_trunc('month', max(end_date)),
                INTERVAL 1 MONTH
            )
        ) AS m
    FROM clean_extract_rows
    GROUP BY extract_date
),
spans AS (
    SELECT extract_date, account_id, date_diff('month', min(m), max(m)) + 1 AS n
    FROM clean_extract_rows
    JOIN months USING (extract_date)
    WHERE account_id IS NOT NULL AND last_day(m) BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT
    extract_date, warn_rows,
    coalesce(failed, 0)::INT AS failed_checks,
    failed_checks = 0 AS published,
    max(if(published, extract_date, NULL)) OVER (ORDER BY extract_date) AS serving_extract,
    if(published, coalesce(n, 0), NULL)::BIGINT AS fact_rows
FROM warnings
LEFT JOIN errors USING (extract_date)
LEFT JOIN (SELECT extract_date, sum(n) AS n FROM spans GROUP BY ALL) USING (extract_date)
