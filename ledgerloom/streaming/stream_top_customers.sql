WITH amounts AS (
    SELECT sender_account_id, amount, 0 AS streamed FROM landed_transactions
    UNION ALL
    SELECT sender_account_id, amount, amount FROM {{valid_messages}}
)
SELECT customer_id, full_name, sum(amount)::DECIMAL(20, 2) AS total_amount,
       sum(streamed)::DECIMAL(20, 2) AS streamed_amount,
       row_number() OVER (ORDER BY sum(amount) DESC, customer_id NULLS LAST)::INTEGER AS rank
FROM amounts
LEFT JOIN bank_accounts ON account_id = sender_account_id
LEFT JOIN bank_customers ON id = customer_id
GROUP BY customer_id, full_name
QUALIFY rank <= 10
