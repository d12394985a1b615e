WITH pairs AS (
    SELECT
        change_category AS from_category,
        lead(change_category) OVER w AS to_category,
        date_diff('month', date_month, lead(date_month) OVER w) AS months_apart
    FROM fact
    WHERE change_category <> 'no_change'
    WINDOW w AS (PARTITION BY account_id ORDER BY date_month)
)
SELECT
    from_category, to_category,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS transition_share,
    avg(months_apart) AS mean_months
FROM pairs
WHERE to_category IS NOT NULL
GROUP BY from_category, to_category
