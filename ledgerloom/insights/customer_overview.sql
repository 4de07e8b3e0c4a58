WITH sent AS {{attributed_transactions}},
flagged AS (
    SELECT customer_id FROM sent
    GROUP BY customer_id, sender_account_id, timestamp::DATE
    HAVING count(*) > 1 OR sum(amount) > 10000
)
SELECT c.id AS customer_id, c.full_name,
       (SELECT count(*) FROM bank_accounts a WHERE a.customer_id = c.id) AS account_count,
       count(s.amount) AS total_transactions,
       coalesce(sum(s.amount), 0)::DECIMAL(20, 2) AS total_amount,
       coalesce(sum(s.signed_amount), 0)::DECIMAL(20, 2) AS net_balance,
       (SELECT count(*) FROM flagged f WHERE f.customer_id = c.id) AS flagged_days,
       (SELECT d.device_type FROM sent d WHERE d.customer_id = c.id AND d.device_type IS NOT NULL
        GROUP BY d.device_type ORDER BY count(*) DESC, d.device_type LIMIT 1) AS primary_device,
       max(s.timestamp) AS last_transaction_time
FROM bank_customers c LEFT JOIN sent s ON s.customer_id = c.id
GROUP BY c.id, c.full_name
