SELECT hour(timestamp)::INTEGER AS hour, (dayofweek(timestamp) + 1)::INTEGER AS day_of_week, transaction_type,
       count(*) AS transaction_count, sum(amount)::DECIMAL(20, 2) AS total_amount, max(timestamp) AS last_analyzed
FROM landed_transactions
GROUP BY ALL
