SELECT a.account_id, a.customer_id, max(s.timestamp) AS last_sent_at,
       ((SELECT max(timestamp)::DATE FROM landed_transactions) - max(s.timestamp)::DATE)::INTEGER AS idle_days,
       coalesce(sum(s.signed_amount), 0)::DECIMAL(20, 2) AS balance,
       (SELECT max(r.timestamp) FROM landed_transactions r WHERE r.receiver_account_id = a.account_id)
           AS last_received_at
FROM bank_accounts a LEFT JOIN {{attributed_transactions}} s ON s.sender_account_id = a.account_id
GROUP BY a.account_id, a.customer_id
HAVING last_sent_at IS NULL OR idle_days >= 90
