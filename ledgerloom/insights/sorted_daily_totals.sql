-- Per segment, the sorted daily sums and counts whose quantiles approx_daily_limit_quantiles estimates.
SELECT customer_segment, list(amount ORDER BY amount) AS amounts, list(n ORDER BY n) AS counts
FROM (
    SELECT customer_segment, sum(amount) AS amount, count(*) AS n
    FROM {{attributed_transactions}}
    GROUP BY customer_segment, sender_account_id, timestamp::DATE
)
GROUP BY ALL
