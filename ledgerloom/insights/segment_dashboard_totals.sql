SELECT grouping(customer_segment, income_category, month_start)::INTEGER AS total_level,
       customer_segment, income_category, month_start,
       count(*) AS transaction_count,
       sum(amount)::DECIMAL(20, 2) AS total_amount,
       count(DISTINCT customer_id) AS active_customers
FROM {{attributed_transactions}}
GROUP BY CUBE (customer_segment, income_category, month_start)
HAVING count(*) > 0
