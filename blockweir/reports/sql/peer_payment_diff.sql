WITH payments AS (
    SELECT is_ours, kind, id, max(tokens::HUGEINT)::VARCHAR AS tokens FROM {{compared_payments}} GROUP BY ALL
)
SELECT kind,
       id,
       if(theirs.is_ours IS NULL, 'only_ours', if(ours.is_ours IS NULL, 'only_theirs', 'amount')) AS issue,
       ours.tokens AS our_tokens,
       theirs.tokens AS their_tokens
FROM (FROM payments WHERE is_ours) AS ours
FULL JOIN (FROM payments WHERE NOT is_ours) AS theirs USING (kind, id)
WHERE NOT coalesce(ours.tokens = theirs.tokens, false)
