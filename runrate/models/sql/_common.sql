-- Relations that the other statements build on.
WITH renamed AS (
    SELECT
        account_id, subscription_id, subscription_quantity,
        subscription_deal_close_date AS deal_close_date,
        subscription_start_date AS start_date,
        subscription_end_date AS end_date,
        subscription_product_line AS product_line,
        subscription_status AS status,
        subscription_arr_usd AS arr_usd
    FROM raw_subscriptions
),
clean AS (
    SELECT * REPLACE (if(arr_usd < 0.001, 0, arr_usd) AS arr_usd)
    FROM renamed
    WHERE start_date <= end_date AND isfinite(arr_usd) AND arr_usd >= 0
),
paid AS (
    FROM clean WHERE account_id IS NOT NULL AND arr_usd > 0
),
bounds AS (
    SELECT
        date_trunc('month', min(start_date))::DATE AS first_month,
        date_trunc('month', max(end_date))::DATE AS horizon
    FROM clean
),
calendar AS (
    SELECT unnest(range(first_month, horizon, INTERVAL 1 MONTH))::DATE AS date_month
    FROM bounds
),
-- Every clean row in each month at whose end it runs.
live AS (
    FROM clean
    JOIN calendar ON last_day(date_month) BETWEEN start_date AND end_date
),
account_arr AS (
    SELECT account_id, date_month, sum(arr_usd::DECIMAL(38, 6)) AS arr
    FROM live
    WHERE account_id IS NOT NULL
    GROUP BY ALL
),
lifespans AS (
    SELECT
        account_id,
        min(date_month) AS first_live,
        max(date_month) AS last_live,
        min(date_month) FILTER (arr > 0) AS first_paid
    FROM account_arr
    GROUP BY ALL
),
-- Every account in every month of the calendar.
grid AS (
    SELECT
        * REPLACE (coalesce(a.arr, 0) AS arr),
        lag(coalesce(a.arr, 0), 1, 0) OVER (PARTITION BY account_id ORDER BY date_month) AS prior
    FROM lifespans
    CROSS JOIN calendar
    LEFT JOIN account_arr a USING (account_id, date_month)
),
-- The part of the grid between each account's first and last live month.
fact AS (
    SELECT
        *,
        CASE sign(arr - prior)
            WHEN 0 THEN 'no_change'
            WHEN -1 THEN if(arr = 0, 'churn', 'downgrade')
            ELSE if(prior > 0, 'upgrade', if(date_month = first_live, 'new', 'reactivation'))
        END AS change_category
    FROM grid
    WHERE date_month BETWEEN first_live AND last_live
),
extract_dates AS (
    SELECT
        extract_date,
        lag(extract_date) OVER w AS previous_date,
        lead(extract_date) OVER w AS next_date
    FROM (SELECT DISTINCT extract_date FROM subscription_extracts)
    WINDOW w AS (ORDER BY extract_date)
),
extract_rows AS (
    SELECT
        extract_date, account_id, subscription_id, subscription_quantity,
        subscription_start_date AS start_date,
        subscription_end_date AS end_date,
        subscription_product_line AS product_line,
        subscription_status AS status,
        subscription_arr_usd AS arr_usd
    FROM subscription_extracts
),
clean_extract_rows AS (
    SELECT * REPLACE (if(arr_usd < 0.001, 0, arr_usd) AS arr_usd)
    FROM extract_rows
    WHERE start_date <= end_date AND isfinite(arr_usd) AND arr_usd >= 0
),
-- Per extract, the ids whose rows all agree.
unambiguous AS (
    FROM (SELECT DISTINCT * FROM subscription_extracts WHERE subscription_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY extract_date, subscription_id) = 1
),
-- Each change once, however often it was delivered.
change_rows AS (
    SELECT DISTINCT
        change_id, op, changed_at, received_at, account_id, subscription_id,
        subscription_start_date AS start_date,
        subscription_end_date AS end_date,
        subscription_product_line AS product_line,
        subscription_status AS status,
        subscription_arr_usd AS arr_usd,
        coalesce(start_date <= end_date AND isfinite(arr_usd) AND arr_usd >= 0, false) AS is_clean
    FROM subscription_changes
),
last_changes AS (
    FROM subscription_changes
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
-- The export with the last change of each id applied.
merged AS (
    SELECT *, NULL::BIGINT AS last_change_id
    FROM raw_subscriptions
    ANTI JOIN last_changes USING (subscription_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at, received_at), change_id AS last_change_id
    FROM last_changes
    WHERE op <> 'delete'
),
csv_fields AS (
    SELECT
        *,
        regexp_replace(line_text, '\r$', '') AS body,
        regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),){9}') AS has_nine,
        [
            nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
                FOR x IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM subscription_csv_lines
    WHERE line_no <> 1 AND body <> ''
),
-- Every data line, typed, with the reason if it is malformed.
csv_rows AS (
    SELECT
        line_id, file_name, line_no, line_text,
        try_cast(regexp_extract(f[1], '^-?\d+$') AS BIGINT) AS account_id,
        f[2] AS subscription_id,
        try_cast(regexp_extract(f[3], '^-?\d+$') AS INT) AS subscription_quantity,
        try_cast(regexp_extract(f[4], '^\d{4}-\d\d-\d\d$') AS DATE) AS subscription_deal_close_date,
        f[5] AS subscription_product_line,
        f[6] AS subscription_status,
        try_cast(regexp_extract(f[7], '^\d{4}-\d\d-\d\d$') AS DATE) AS subscription_start_date,
        try_cast(regexp_extract(f[8], '^\d{4}-\d\d-\d\d$') AS DATE) AS subscription_end_date,
        try_cast(regexp_extract(f[9], '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DOUBLE)
            AS subscription_arr_usd,
        CASE
            WHEN NOT has_nine THEN 'structure'
            WHEN f[1] NOTNULL AND account_id ISNULL THEN 'account_id'
            WHEN f[3] NOTNULL AND subscription_quantity ISNULL THEN 'subscription_quantity'
            WHEN f[4] NOTNULL AND subscription_deal_close_date ISNULL
                THEN 'subscription_deal_close_date'
            WHEN f[7] NOTNULL AND subscription_start_date ISNULL THEN 'subscription_start_date'
            WHEN f[8] NOTNULL AND subscription_end_date ISNULL THEN 'subscription_end_date'
            WHEN f[9] NOTNULL AND subscription_arr_usd ISNULL THEN 'subscription_arr_usd'
        END AS reason
    FROM csv_fields
)
