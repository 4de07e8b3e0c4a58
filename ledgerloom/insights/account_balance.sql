WITH balances AS (
    SELECT account_id, timestamp,
           sum(signed_amount) OVER (PARTITION BY account_id ORDER BY timestamp)::DECIMAL(20, 2) AS balance
    FROM {{attributed_transactions}}
)
SELECT account_id,
       arg_min(balance, timestamp) AS opening_balance,
       arg_max(balance, timestamp) AS current_balance,
       max(balance) AS highest_balance,
       min(balance) AS lowest_balance,
       sum(balance)::DOUBLE / count(*) AS avg_balance,
       max(timestamp) AS last_updated
FROM balances
GROUP BY ALL
