WITH ids AS (
    SELECT DISTINCT
        account_id,
        subscription_id AS id,
        length(regexp_replace(subscription_id, '[0-9a-f]', '', 'g'))::INT AS masked_chars
    FROM renamed
    WHERE account_id IS NOT NULL AND length(subscription_id) = 32
)
SELECT m.account_id, m.id AS masked_id, c.id AS candidate_id, m.masked_chars
FROM (
    SELECT *, regexp_replace(id, '[^0-9a-f]', '_', 'g') AS pattern
    FROM ids
    WHERE masked_chars BETWEEN 1 AND 3
) m
LEFT JOIN (FROM ids WHERE masked_chars = 0) c ON c.account_id = m.account_id AND c.id LIKE m.pattern
