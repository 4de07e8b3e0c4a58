WITH readings AS (
    SELECT sender_account_id, timestamp, count(*) AS n,
           sum(sum(signed_amount)) OVER (PARTITION BY sender_account_id ORDER BY timestamp) AS balance
    FROM {{attributed_transactions}}
    GROUP BY sender_account_id, timestamp
), ended AS (
    SELECT *, min(timestamp) FILTER (balance >= 0)
              OVER (PARTITION BY sender_account_id ORDER BY timestamp DESC) AS ended_at
    FROM readings
)
SELECT sender_account_id, min(timestamp) AS started_at, ended_at,
       min(balance)::DECIMAL(20, 2) AS lowest_balance, sum(n)::BIGINT AS transaction_count
FROM ended
WHERE balance < 0
GROUP BY ALL
