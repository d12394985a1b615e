WITH sent AS (
    SELECT
        file_name,
        CASE
            WHEN reason IS NOT NULL THEN 'malformed'
            WHEN subscription_start_date > subscription_end_date OR subscription_arr_usd < 0
                THEN 'quarantined'
            WHEN subscription_start_date <= subscription_end_date
                AND isfinite(subscription_arr_usd)
                THEN 'clean'
            ELSE 'unaccounted'
        END AS fate
    FROM csv_rows
)
SELECT
    file_name,
    count(*) FILTER (fate = 'malformed') AS malformed_lines,
    count(*) FILTER (fate = 'clean') AS clean_rows,
    count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
    count(*) FILTER (fate = 'unaccounted') AS unaccounted_rows
FROM (SELECT DISTINCT file_name FROM subscription_csv_lines)
LEFT JOIN sent USING (file_name)
GROUP BY file_name
