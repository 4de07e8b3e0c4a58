SELECT sender_account_id,
       CASE WHEN account_id IS NULL THEN 'unknown_account'
            WHEN customer_id IS NULL THEN 'no_owner' ELSE 'unlisted_customer' END AS problem,
       customer_id, count(*) AS transaction_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM {{attributed_transactions}}
WHERE listed_id IS NULL
GROUP BY ALL
