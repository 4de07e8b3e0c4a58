SELECT sender_account_id, transaction_id, timestamp, location,
       lag(transaction_id) OVER w AS previous_transaction_id,
       lag(timestamp) OVER w AS previous_timestamp,
       lag(location) OVER w AS previous_location
FROM landed_transactions
WHERE trim(location, ' ') <> ''
WINDOW w AS (PARTITION BY sender_account_id ORDER BY timestamp, transaction_id, location)
QUALIFY timestamp <= previous_timestamp + INTERVAL 30 MINUTES
    AND lower(trim(location, ' ')) <> lower(trim(previous_location, ' '))
