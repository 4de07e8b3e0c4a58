-- The true numbers that approx_active_accounts estimates.
SELECT day AS transaction_date,
       count(*) FILTER (timestamp::DATE = day) AS transaction_count,
       count(DISTINCT sender_account_id) FILTER (timestamp::DATE = day) AS active_1d,
       count(DISTINCT sender_account_id) FILTER (timestamp::DATE > day - 7) AS active_7d,
       count(DISTINCT sender_account_id) AS active_30d
FROM (SELECT DISTINCT timestamp::DATE AS day FROM landed_transactions)
JOIN landed_transactions ON timestamp::DATE BETWEEN day - 29 AND day
GROUP BY day
