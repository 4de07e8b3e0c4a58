WITH RECURSIVE shares AS MATERIALIZED (
    SELECT sender_account_id AS account_id, receiver_account_id,
           sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY sender_account_id)::DOUBLE AS share
    FROM {{transfers}}
    GROUP BY sender_account_id, receiver_account_id
), accounts AS MATERIALIZED (
    SELECT account_id, account_id IN (SELECT account_id FROM shares) AS sends, count(*) OVER () AS n
    FROM (SELECT account_id FROM shares UNION SELECT receiver_account_id FROM shares)
), scores AS (
    SELECT 0 AS step, account_id, sends, n, 1 / n AS score FROM accounts
    UNION ALL
    SELECT step + 1, account_id, sends, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(sends, 0, score)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT receiver_account_id, sum(score * share) AS received
        FROM scores JOIN shares USING (account_id)
        GROUP BY ALL
    ) ON receiver_account_id = account_id
    WHERE step < 20
)
SELECT account_id, score FROM scores WHERE step = 20
