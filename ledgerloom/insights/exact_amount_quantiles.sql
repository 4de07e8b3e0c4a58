SELECT customer_segment, income_category, count(*) AS transaction_count,
       list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount,
       list(amount ORDER BY amount)[(90 * count(*) + 99) // 100] AS p90_amount,
       list(amount ORDER BY amount)[(99 * count(*) + 99) // 100] AS p99_amount
FROM {{attributed_transactions}}
GROUP BY ALL
