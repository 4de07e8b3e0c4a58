WITH gaps AS (
    SELECT *, floor(epoch(timestamp))
              - lag(floor(epoch(timestamp))) OVER (PARTITION BY customer_id ORDER BY timestamp) AS gap
    FROM {{attributed_transactions}}
)
SELECT customer_id, full_name,
       avg(hour(timestamp)) AS avg_activity_hour,
       avg(gap) AS avg_time_between_transactions,
       min(timestamp) AS first_transaction_time,
       max(timestamp) AS last_transaction_time,
       count(*) AS total_transactions,
       sum(amount)::DECIMAL(20, 2) AS total_amount
FROM gaps
GROUP BY ALL
