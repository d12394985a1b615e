WITH decembers AS (
    SELECT
        year(date_month)::INT AS arr_year,
        account_id, arr,
        CASE
            WHEN arr = 0 THEN 0
            WHEN arr < 1000 THEN 1
            WHEN arr < 10000 THEN 2
            WHEN arr < 100000 THEN 3
            ELSE 4
        END AS band
    FROM grid
    WHERE month(date_month) = 12
),
pairs AS (
    SELECT *, lag(band, 1, 0) OVER w AS from_band, lag(arr, 1, 0) OVER w AS earlier
    FROM decembers
    WINDOW w AS (PARTITION BY account_id ORDER BY arr_year)
)
SELECT
    arr_year, from_band,
    band AS to_band,
    count(*) AS accounts,
    sum(earlier)::DOUBLE AS from_arr,
    sum(arr)::DOUBLE AS to_arr
FROM pairs
WHERE from_band > 0 OR band > 0
GROUP BY ALL
