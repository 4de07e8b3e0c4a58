-- Every landed row with its account, its customer and its effect on the balance.
SELECT t.*, a.account_id, a.customer_id, c.id AS listed_id, c.full_name, c.customer_segment,
       CASE WHEN c.income IS NULL THEN 'Unknown' WHEN c.income < 20000 THEN 'Low'
            WHEN c.income < 70000 THEN 'Medium' ELSE 'High' END AS income_category,
       CASE WHEN t.transaction_type = 'CREDIT' THEN t.amount ELSE -t.amount END AS signed_amount,
       date_trunc('month', t.timestamp)::DATE AS month_start
FROM landed_transactions t
LEFT JOIN bank_accounts a ON a.account_id = t.sender_account_id
LEFT JOIN bank_customers c ON c.id = a.customer_id
