SELECT transaction_date,
       sum(daily_transaction_count)::BIGINT AS landed_rows,
       sum(daily_transaction_amount)::DECIMAL(20, 2) AS landed_amount,
       count(*) AS account_days,
       sum(daily_transaction_count)::BIGINT AS counted_rows,
       count(*) FILTER (is_fraud) AS flagged_days,
       count(detected_at) AS detections,
       count(alerted_at) AS alerts
FROM {{stream_daily_activity}}
LEFT JOIN {{stream_fraud_status}} USING (sender_account_id, transaction_date)
LEFT JOIN {{stream_fraud_alerts}} USING (sender_account_id, transaction_date)
GROUP BY transaction_date
