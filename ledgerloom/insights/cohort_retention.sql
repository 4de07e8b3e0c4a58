WITH visits AS (
    SELECT DISTINCT customer_id, month_start, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {{attributed_transactions}}
    WHERE customer_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
