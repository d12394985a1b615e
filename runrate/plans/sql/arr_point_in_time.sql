WITH states AS (
    FROM (
        SELECT
            unnest(
                generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY)
            )::DATE AS arr_date
        FROM change_rows
    ), (VALUES (true), (false)) t(as_known)
),
applied AS (
    FROM states
    JOIN change_rows ON if(as_known, received_at, changed_at)::DATE <= arr_date
    QUALIFY row_number() OVER (
        PARTITION BY arr_date, as_known, subscription_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
counted AS (
    SELECT arr_date, as_known, if(arr_usd < 0.001, 0, arr_usd) AS arr_usd
    FROM applied
    WHERE op <> 'delete' AND is_clean AND arr_date BETWEEN start_date AND end_date
    UNION ALL
    SELECT arr_date, as_known, arr_usd
    FROM states
    JOIN clean ON arr_date BETWEEN start_date AND end_date
    ANTI JOIN applied USING (arr_date, as_known, subscription_id)
    UNION ALL
    SELECT arr_date, as_known, 0
    FROM states
)
SELECT
    arr_date,
    fsum(arr_usd) FILTER (as_known) AS arr_as_known,
    fsum(arr_usd) FILTER (NOT as_known) AS arr_in_hindsight
FROM counted
GROUP BY arr_date
