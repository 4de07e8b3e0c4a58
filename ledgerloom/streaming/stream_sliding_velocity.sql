WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{valid_messages}}
)
SELECT sender_account_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS transaction_count, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM placed
GROUP BY ALL
HAVING count(*) > 5 OR sum(amount) > 10000
