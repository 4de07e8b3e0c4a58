SELECT sender_account_id, transaction_id, timestamp, signed_amount,
       sum(signed_amount) OVER (PARTITION BY sender_account_id ORDER BY timestamp)::DECIMAL(20, 2) AS running_balance
FROM {{attributed_transactions}}
