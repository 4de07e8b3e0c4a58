WITH days AS (
    SELECT sender_account_id, transaction_date, daily_transaction_amount AS amount FROM {{daily_activity_flags}}
)
SELECT d.sender_account_id, d.transaction_date, d.amount AS daily_amount,
       count(*) AS baseline_days, avg(b.amount) AS baseline_mean, stddev_samp(b.amount) AS baseline_stddev,
       (d.amount - avg(b.amount)) / stddev_samp(b.amount) AS z_score
FROM days d
JOIN days b ON b.sender_account_id = d.sender_account_id AND d.transaction_date - b.transaction_date BETWEEN 1 AND 90
GROUP BY d.sender_account_id, d.transaction_date, d.amount
HAVING count(*) >= 10 AND min(b.amount) < max(b.amount) AND z_score > 3
