WITH charges AS (
    SELECT sender_account_id, receiver_account_id, product_name, amount, transaction_id, min(timestamp) AS timestamp
    FROM landed_transactions
    WHERE product_name IS NOT NULL AND amount > 0
    GROUP BY ALL
)
SELECT *, lag(transaction_id) OVER w AS previous_transaction_id, lag(timestamp) OVER w AS previous_timestamp
FROM charges
WINDOW w AS (PARTITION BY sender_account_id, receiver_account_id, product_name, amount
             ORDER BY timestamp, transaction_id)
QUALIFY timestamp <= previous_timestamp + INTERVAL 60 SECONDS
