WITH comparable AS (
    SELECT *, (timestamp, transaction_type, sender_account_id, receiver_account_id, nullif(amount, 0),
               nullif(transaction_fee, 0), subtype, device_type, location, product_name,
               nullif(product_amount, 0), transaction_message) AS content
    FROM (SELECT * FROM source_transactions UNION ALL BY NAME SELECT * FROM landed_transactions)
)
SELECT s.transaction_id,
       CASE WHEN count(l.amount) = 0 AND bool_or(
                s.timestamp IS NULL OR s.sender_account_id IS NULL OR coalesce(s.amount, 0) = 0) THEN 'unsendable'
            WHEN count(l.amount) = 0 THEN 'missing'
            WHEN bool_or(l.content IS DISTINCT FROM s.content) THEN 'changed'
            WHEN count(l.amount) > 1 THEN 'repeated' END AS status,
       count(l.amount) AS landed_rows, s.amount AS source_amount, sum(l.amount)::DECIMAL(20, 2) AS landed_amount
FROM comparable s
LEFT JOIN comparable l ON l.transaction_id = s.transaction_id AND l.transaction_date IS NOT NULL
WHERE s.transaction_date IS NULL
GROUP BY s.transaction_id, s.amount
HAVING status IS NOT NULL
