WITH all_messages AS (SELECT * FROM txn_messages)
SELECT 1 AS publication, * FROM (
    WITH txn_messages AS (SELECT * FROM all_messages WHERE arrived_at < TIMESTAMPTZ '2024-04-01 00:00:00+00')
    SELECT * FROM {{stream_daily_activity}} LEFT JOIN {{stream_fraud_status}} USING (sender_account_id, transaction_date)
)
UNION ALL
SELECT 2, * FROM {{stream_daily_activity}} LEFT JOIN {{stream_fraud_status}} USING (sender_account_id, transaction_date)
