SELECT sender_account_id, transaction_date, is_fraud, daily_transaction_count, daily_transaction_amount,
       count(*) OVER stratum AS stratum_size
FROM {{daily_activity_flags}}
WINDOW stratum AS (PARTITION BY date_trunc('month', transaction_date), is_fraud)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit|' || sender_account_id || '|' || transaction_date)) <= 25
