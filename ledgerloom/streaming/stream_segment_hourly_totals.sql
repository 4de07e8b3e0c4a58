WITH landed_transactions AS {{stream_land_valid}}
SELECT date_trunc('hour', timestamp) AS hour_start, customer_segment, count(*) AS transaction_count,
       sum(amount)::DECIMAL(20, 2) AS total_amount, max(amount) AS max_amount
FROM {{attributed_transactions}}
GROUP BY ALL
