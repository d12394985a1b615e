WITH signed AS (
    SELECT *, date_trunc('month', deal_close_date) AS closed
    FROM paid
    WHERE deal_close_date IS NOT NULL
),
months AS (
    SELECT
        unnest(
            generate_series(
                min(closed), max(greatest(deal_close_date, start_date)), INTERVAL 1 MONTH
            )
        )::DATE AS date_month
    FROM signed
)
SELECT
    date_month,
    count(DISTINCT (account_id, deal_close_date)) FILTER (closed = date_month) AS deals,
    sum(if(closed = date_month, arr_usd, 0)) AS booked_arr,
    sum(if(closed = date_month AND deal_close_date > start_date, arr_usd, 0)) AS backdated_arr,
    sum(if(closed <= date_month AND start_date > last_day(date_month), arr_usd, 0)) AS backlog_arr
FROM months, signed
GROUP BY date_month
