WITH labelled AS (
    SELECT *, lower(trim(device_type, ' ')) AS device, lower(trim(location, ' ')) AS place FROM landed_transactions
)
SELECT sender_account_id, transaction_id, timestamp, amount, device_type, location,
       rank() OVER (PARTITION BY sender_account_id ORDER BY timestamp) - 1 AS earlier_transactions
FROM labelled
QUALIFY device <> '' AND place <> '' AND earlier_transactions >= 10
    AND rank() OVER (PARTITION BY sender_account_id, device ORDER BY timestamp) = 1
    AND rank() OVER (PARTITION BY sender_account_id, place ORDER BY timestamp) = 1
