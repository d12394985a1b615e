SELECT subscription_id, date_month, count(*) AS n_records, sum(arr_usd) AS total_arr
FROM live
GROUP BY ALL
HAVING count(*) > 1
