SELECT customer_id, transaction_date, count(*) AS account_count,
       sum(daily_transaction_count)::BIGINT AS transaction_count,
       sum(daily_transaction_amount)::DECIMAL(20, 2) AS total_amount,
       max(daily_transaction_amount) AS largest_account_amount
FROM {{daily_activity_flags}} JOIN bank_accounts ON account_id = sender_account_id
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING total_amount > 10000 AND largest_account_amount <= 10000
