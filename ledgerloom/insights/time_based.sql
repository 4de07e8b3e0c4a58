SELECT sender_account_id,
       sum(if(hour(timestamp) BETWEEN 9 AND 17, amount, 0))::DOUBLE / count(*) AS avg_business_hour_amount,
       sum(if(hour(timestamp) >= 18, amount, 0))::DOUBLE / count(*) AS avg_evening_amount,
       sum(if(hour(timestamp) <= 8, amount, 0))::DOUBLE / count(*) AS avg_early_morning_amount,
       max(timestamp) AS last_transaction_time
FROM landed_transactions
GROUP BY ALL
