WITH months AS (
    SELECT date_month, sum(arr)::DOUBLE AS total_arr, count(*) FILTER (arr > 0) AS customers
    FROM grid
    WHERE date_month BETWEEN (
        SELECT min(first_live) FROM lifespans
    ) AND (SELECT max(last_live) FROM lifespans)
    GROUP BY date_month
)
SELECT
    date_month, total_arr,
    total_arr / 12 AS mrr,
    total_arr / nullif(customers, 0) AS arr_per_customer,
    total_arr / nullif(lag(total_arr) OVER w, 0) - 1 AS month_growth,
    total_arr / nullif(lag(total_arr, 12) OVER w, 0) - 1 AS year_growth,
    avg(total_arr) OVER (w ROWS 11 PRECEDING) AS trailing_mean_arr
FROM months
WINDOW w AS (ORDER BY date_month)
