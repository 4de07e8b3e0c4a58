WITH ranked AS (
    SELECT month_start, customer_segment,
           row_number() OVER (
               PARTITION BY month_start, customer_segment ORDER BY sum(amount) DESC, customer_id
           )::INTEGER AS rank,
           customer_id, full_name, sum(amount)::DECIMAL(20, 2) AS total_amount
    FROM {{attributed_transactions}}
    WHERE listed_id IS NOT NULL
    GROUP BY month_start, customer_segment, customer_id, full_name
)
SELECT this.*, earlier.rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
       ON earlier.customer_id = this.customer_id AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.rank <= 10
