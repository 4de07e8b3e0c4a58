SELECT transaction_id, timestamp, sender_account_id, receiver_account_id, amount
FROM landed_transactions
WHERE transaction_type = 'TRANSFER' AND amount > 0 AND receiver_account_id <> sender_account_id
