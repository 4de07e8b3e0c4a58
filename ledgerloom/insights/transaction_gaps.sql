SELECT customer_id, transaction_id, timestamp,
       lag(transaction_id) OVER w AS previous_transaction_id,
       (floor(epoch(timestamp)) - floor(epoch(lag(timestamp) OVER w)))::BIGINT AS gap_seconds
FROM {{attributed_transactions}}
WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id)
