SELECT sender_account_id, transaction_date,
       count(*) FILTER (on_time) AS daily_transaction_count,
       sum(if(on_time, amount, 0))::DECIMAL(20, 2) AS daily_transaction_amount,
       daily_transaction_count > 1 OR daily_transaction_amount > 10000 AS is_fraud,
       count(*) FILTER (NOT on_time) AS late_count,
       sum(if(on_time, 0, amount))::DECIMAL(20, 2) AS late_amount
FROM (SELECT *, arrived_at < transaction_date + INTERVAL 72 HOURS AS on_time FROM {{valid_messages}})
GROUP BY sender_account_id, transaction_date
