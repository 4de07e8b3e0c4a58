SELECT customer_id, full_name, sum(amount)::DECIMAL(20, 2) AS total_amount,
       row_number() OVER (ORDER BY sum(amount) DESC, customer_id NULLS LAST)::INTEGER AS rank
FROM {{attributed_transactions}}
GROUP BY customer_id, full_name
QUALIFY rank <= 10
