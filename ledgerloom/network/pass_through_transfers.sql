WITH moves AS (SELECT DISTINCT * FROM {{transfers}})
SELECT incoming.*, count(*) AS onward_count, sum(onward.amount)::DECIMAL(20, 2) AS onward_amount
FROM moves incoming
JOIN moves onward
  ON onward.sender_account_id = incoming.receiver_account_id
 AND onward.timestamp > incoming.timestamp AND onward.timestamp <= incoming.timestamp + INTERVAL 2 HOURS
WHERE incoming.amount >= 1000
GROUP BY ALL
HAVING onward_amount BETWEEN 0.9 * incoming.amount AND 1.1 * incoming.amount
