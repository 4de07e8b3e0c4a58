SELECT customer_id, max(timestamp) AS last_transaction_time, count(*) AS total_transactions,
       sum(amount)::DECIMAL(20, 2) AS total_amount,
       (1 + 5 * (rank() OVER (ORDER BY max(timestamp)) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY sum(amount)) - 1) // count(*) OVER ())::INTEGER AS volume_score
FROM {{attributed_transactions}}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
