SELECT account_id, max(last_alert_at) AS last_alert_at, max(last_alert_at) + INTERVAL 172800 SECONDS AS expires_at
FROM (SELECT * FROM alert_marks UNION ALL SELECT sender_account_id, alerted_at FROM {{stream_fraud_alerts}})
GROUP BY account_id
HAVING coalesce(expires_at > (SELECT max(arrived_at) FROM txn_messages), TRUE)
