SELECT sender_account_id, timestamp::DATE AS transaction_date,
       count(*) AS daily_transaction_count,
       sum(amount)::DECIMAL(20, 2) AS daily_transaction_amount,
       count(*) > 1 OR sum(amount) > 10000 AS is_fraud
FROM landed_transactions
GROUP BY ALL
