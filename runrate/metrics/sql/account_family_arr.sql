WITH RECURSIVE tree AS (
    SELECT account_id, [account_id] AS lineage
    FROM accounts
    WHERE parent_account_id IS NULL
        OR parent_account_id = account_id
        OR parent_account_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT a.account_id, list_append(lineage, a.account_id)
    FROM tree t
    JOIN accounts a ON a.parent_account_id = t.account_id AND a.account_id <> t.account_id
),
own AS (
    SELECT account_id, sum(arr_usd) AS arr
    FROM paid
    WHERE DATE '2025-12-31' BETWEEN start_date AND end_date
    GROUP BY ALL
),
subtrees AS (
    SELECT ancestor AS account_id, coalesce(sum(arr), 0) AS subtree_arr
    FROM (SELECT unnest(lineage) AS ancestor, arr FROM tree LEFT JOIN own USING (account_id))
    GROUP BY ancestor
)
SELECT
    account_id,
    lineage[1] AS root_account_id,
    (len(lineage) - 1)::INT AS depth,
    coalesce(arr, 0) AS own_arr,
    subtree_arr
FROM accounts
LEFT JOIN tree USING (account_id)
LEFT JOIN own USING (account_id)
LEFT JOIN subtrees USING (account_id)
