SELECT sender_account_id, device_type, count(*) AS transactions_count,
       sum(amount)::DECIMAL(20, 2) AS total_amount, max(timestamp) AS last_used
FROM landed_transactions
GROUP BY ALL
