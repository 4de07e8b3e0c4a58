-- What customer_behavior_clusters knows about each customer.
SELECT customer_id, count(*) AS total_transactions, sum(abs(amount))::DOUBLE / count(*) AS mean_size,
       count(*) FILTER (hour(timestamp) <= 8) / count(*) AS early_share,
       count(*) FILTER (hour(timestamp) BETWEEN 9 AND 17) / count(*) AS business_share,
       count(*) FILTER (hour(timestamp) >= 18) / count(*) AS evening_share
FROM {{attributed_transactions}}
WHERE customer_id IS NOT NULL
GROUP BY ALL
