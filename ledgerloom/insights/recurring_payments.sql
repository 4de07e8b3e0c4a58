WITH days AS (
    SELECT DISTINCT sender_account_id, receiver_account_id, amount, timestamp::DATE AS day
    FROM landed_transactions
    WHERE amount > 0 AND receiver_account_id <> sender_account_id AND transaction_type IS DISTINCT FROM 'CREDIT'
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY sender_account_id, receiver_account_id, amount ORDER BY day) AS gap
    FROM days
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap NOT BETWEEN 28 AND 31)
              OVER (PARTITION BY sender_account_id, receiver_account_id, amount ORDER BY day) AS series
    FROM gaps
)
SELECT sender_account_id, receiver_account_id, amount, min(day) AS first_date, max(day) AS last_date,
       count(*) AS payment_days, (max(day) + INTERVAL 1 MONTH)::DATE AS next_due_date,
       (SELECT max(timestamp)::DATE FROM landed_transactions) - max(day) > 31 AS stopped
FROM numbered
GROUP BY sender_account_id, receiver_account_id, amount, series
HAVING count(*) >= 3
