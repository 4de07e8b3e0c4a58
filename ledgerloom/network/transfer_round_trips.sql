WITH moves AS (SELECT * FROM {{transfers}} WHERE amount >= 1000)
SELECT a.sender_account_id AS account_a, b.sender_account_id AS account_b, c.sender_account_id AS account_c,
       min(a.timestamp) AS first_started_at, max(c.timestamp) AS last_closed_at
FROM moves a
JOIN moves b ON b.sender_account_id = a.receiver_account_id AND b.timestamp > a.timestamp
JOIN moves c ON c.sender_account_id = b.receiver_account_id AND c.timestamp > b.timestamp
WHERE c.receiver_account_id = a.sender_account_id AND c.timestamp <= a.timestamp + INTERVAL 72 HOURS
GROUP BY ALL
