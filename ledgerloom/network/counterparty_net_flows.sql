SELECT least(sender_account_id, receiver_account_id) AS account_a,
       greatest(sender_account_id, receiver_account_id) AS account_b,
       sum(if(sender_account_id < receiver_account_id, amount, 0))::DECIMAL(20, 2) AS amount_a_to_b,
       sum(if(sender_account_id > receiver_account_id, amount, 0))::DECIMAL(20, 2) AS amount_b_to_a,
       (amount_a_to_b - amount_b_to_a)::DECIMAL(20, 2) AS net_amount,
       count(*) AS transfer_count,
       max(timestamp) AS last_transfer_time
FROM {{transfers}}
GROUP BY account_a, account_b
