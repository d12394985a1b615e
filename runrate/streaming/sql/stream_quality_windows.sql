SELECT
    time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(earlier) AS window_start,
    count(*) AS changes,
    count(*) FILTER (op <> 'delete' AND (start_date > end_date OR arr_usd < 0)) AS rule_breaks,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_changes,
    rule_breaks * 20 > changes AS alert
FROM change_rows, range(0, 24, 6) t(earlier)
GROUP BY 1
