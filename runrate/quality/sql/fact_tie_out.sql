WITH source AS (
    SELECT
        date_month,
        sum(arr_usd::DECIMAL(38, 6)) AS staged,
        sum(if(account_id IS NULL, arr_usd, 0)::DECIMAL(38, 6)) AS unassigned
    FROM live
    GROUP BY date_month
),
stated AS (
    SELECT date_month, sum(arr) AS arr FROM fact GROUP BY date_month
)
SELECT
    date_month,
    staged::DOUBLE AS staged_arr,
    unassigned::DOUBLE AS unassigned_arr,
    coalesce(arr, 0)::DOUBLE AS fact_arr,
    (coalesce(arr, 0) - staged + unassigned)::DOUBLE AS difference
FROM source
LEFT JOIN stated USING (date_month)
WHERE staged > 0
