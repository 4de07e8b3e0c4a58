WITH running AS (
    SELECT sender_account_id, timestamp::DATE AS transaction_date, transaction_id, timestamp AS detected_at,
           count(*) OVER w AS daily_count, sum(amount) OVER w::DECIMAL(20, 2) AS daily_amount
    FROM landed_transactions
    WINDOW w AS (PARTITION BY sender_account_id, timestamp::DATE
                 ORDER BY timestamp, transaction_id, amount ROWS UNBOUNDED PRECEDING)
)
SELECT * FROM running
WHERE daily_count > 1 OR daily_amount > 10000
QUALIFY daily_count = min(daily_count) OVER (PARTITION BY sender_account_id, transaction_date)
