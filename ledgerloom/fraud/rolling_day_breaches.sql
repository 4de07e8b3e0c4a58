SELECT DISTINCT sender_account_id, timestamp AS breached_at,
       count(*) OVER last_day AS trailing_count,
       sum(amount) OVER last_day::DECIMAL(20, 2) AS trailing_amount,
       sum(amount) OVER today::DECIMAL(20, 2) AS day_amount,
       sum(amount) OVER today <= 10000 AS missed_by_daily_limit
FROM landed_transactions
WINDOW last_day AS (PARTITION BY sender_account_id ORDER BY epoch_us(timestamp) RANGE 86399999999 PRECEDING),
       today AS (PARTITION BY sender_account_id, timestamp::DATE ORDER BY timestamp)
QUALIFY trailing_amount > 10000
