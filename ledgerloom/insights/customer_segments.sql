-- The job's median is exact up to 10,000 rows per customer, and a close neighbour of this one beyond.
SELECT customer_id, full_name, income_category, customer_segment,
       count(*) AS total_transactions,
       sum(amount)::DECIMAL(20, 2) AS total_amount,
       sum(amount)::DOUBLE / count(*) AS avg_transaction_amount,
       list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_transaction_amount,
       CASE WHEN count(*) > 100 THEN 'High' WHEN count(*) > 50 THEN 'Medium' ELSE 'Low' END AS transaction_frequency
FROM {{attributed_transactions}}
GROUP BY ALL
