SELECT 'bank_customers' AS table_name, count(*) AS row_count FROM bank_customers
UNION ALL
SELECT 'bank_accounts', count(*) FROM bank_accounts
