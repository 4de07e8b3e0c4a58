WITH landed_transactions AS {{stream_land_valid}},
moves AS {{transfers}}
SELECT DISTINCT sent.transaction_id AS sent_id, back.transaction_id AS returned_id,
       sent.sender_account_id, sent.receiver_account_id, sent.amount,
       sent.timestamp AS sent_at, back.timestamp AS returned_at
FROM moves sent
JOIN moves back
  ON back.sender_account_id = sent.receiver_account_id AND back.receiver_account_id = sent.sender_account_id
 AND back.amount = sent.amount
 AND back.timestamp > sent.timestamp AND back.timestamp <= sent.timestamp + INTERVAL 24 HOURS
