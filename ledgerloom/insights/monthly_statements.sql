WITH calendar AS (
    SELECT sender_account_id,
           unnest(generate_series(date_trunc('month', min(timestamp)::DATE), last_day(max(timestamp)::DATE),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM landed_transactions
    GROUP BY sender_account_id
), days AS (
    SELECT c.sender_account_id, day, count(amount) AS n,
           coalesce(sum(amount) FILTER (transaction_type = 'CREDIT'), 0) AS credited,
           coalesce(sum(amount) FILTER (transaction_type IS DISTINCT FROM 'CREDIT'), 0) AS debited,
           coalesce(sum(transaction_fee), 0) AS charged
    FROM calendar c
    LEFT JOIN landed_transactions t ON t.sender_account_id = c.sender_account_id AND t.timestamp::DATE = day
    GROUP BY ALL
), balances AS (
    SELECT *, sum(credited - debited) OVER (PARTITION BY sender_account_id ORDER BY day) AS balance FROM days
)
SELECT sender_account_id, date_trunc('month', day)::DATE AS month_start,
       arg_min(balance - credited + debited, day)::DECIMAL(20, 2) AS opening_balance,
       sum(credited)::DECIMAL(20, 2) AS credits,
       sum(debited)::DECIMAL(20, 2) AS debits,
       sum(charged)::DECIMAL(20, 2) AS fees,
       arg_max(balance, day)::DECIMAL(20, 2) AS closing_balance,
       sum(n)::BIGINT AS transaction_count,
       sum(balance)::DOUBLE / count(*) AS avg_daily_balance
FROM balances
GROUP BY ALL
