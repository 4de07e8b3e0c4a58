-- The message with which each account-day first passes a limit, with its number in arrival order.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, topic_partition, topic_offset) AS arrival
    FROM {{valid_messages}}
), running AS (
    SELECT sender_account_id, transaction_date, count(*) OVER w AS daily_count,
           sum(amount) OVER w::DECIMAL(20, 2) AS daily_amount, arrived_at AS detected_at, arrival
    FROM numbered
    WINDOW w AS (PARTITION BY sender_account_id, transaction_date ORDER BY arrival)
)
SELECT * FROM running
WHERE daily_count > 1 OR daily_amount > 10000
QUALIFY arrival = min(arrival) OVER (PARTITION BY sender_account_id, transaction_date)
