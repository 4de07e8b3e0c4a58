WITH RECURSIVE moves AS MATERIALIZED {{transfers}},
trails AS (
    SELECT 1 AS steps, moves.* FROM moves JOIN fraud_reviews USING (transaction_id) WHERE confirmed_fraud
    UNION
    SELECT steps + 1, onward.*
    FROM trails
    JOIN moves onward
      ON onward.sender_account_id = trails.receiver_account_id
     AND onward.timestamp > trails.timestamp AND onward.timestamp <= trails.timestamp + INTERVAL 48 HOURS
    WHERE steps < 5
)
SELECT receiver_account_id AS account_id, min(steps) AS hops, min(timestamp) AS first_reached_at,
       count(DISTINCT transaction_id) AS reaching_transfers
FROM trails
GROUP BY ALL
