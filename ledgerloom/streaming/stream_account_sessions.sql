WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY sender_account_id ORDER BY timestamp)
                          + INTERVAL 30 MINUTES AS opens
    FROM {{valid_messages}}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sender_account_id ORDER BY timestamp) AS number FROM marked
)
SELECT sender_account_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS transaction_count, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM numbered
GROUP BY sender_account_id, number
