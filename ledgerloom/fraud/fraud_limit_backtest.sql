WITH days AS (
    SELECT count(*) AS n, sum(amount) AS total, bool_or(confirmed_fraud) AS verdict
    FROM landed_transactions LEFT JOIN fraud_reviews USING (transaction_id)
    GROUP BY sender_account_id, timestamp::DATE
), grid AS (
    SELECT count_limit, unnest([1000, 5000, 10000, 50000]) AS amount_limit
    FROM (SELECT unnest([1, 2, 3, 5, 10]) AS count_limit)
), counted AS (
    SELECT count_limit, amount_limit, count(n) AS flagged_days,
           count(*) FILTER (verdict) AS caught_days,
           count(*) FILTER (NOT verdict) AS false_days,
           (SELECT count(*) FROM days WHERE verdict) - count(*) FILTER (verdict) AS missed_days
    FROM grid LEFT JOIN days ON n > count_limit OR total > amount_limit
    GROUP BY count_limit, amount_limit
)
SELECT *, caught_days / nullif(caught_days + false_days, 0) AS precision_rate,
       caught_days / nullif(caught_days + missed_days, 0) AS recall_rate
FROM counted
