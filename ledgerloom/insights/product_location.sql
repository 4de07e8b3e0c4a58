SELECT product_name, location, count(*) AS transaction_count,
       sum(amount)::DECIMAL(20, 2) AS total_amount,
       sum(amount)::DOUBLE / count(*) AS avg_amount,
       count(DISTINCT sender_account_id) AS unique_customers,
       max(timestamp) AS last_transaction_time
FROM landed_transactions
WHERE product_name IS NOT NULL
GROUP BY ALL
