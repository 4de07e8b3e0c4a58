-- Over the tables `detections`, numbered per account in `turn`, and `marks` of the enclosing statement.
WITH RECURSIVE walk AS (
    SELECT DISTINCT sender_account_id, 0::BIGINT AS turn, last_alert_at AS mark, FALSE AS alerts
    FROM detections LEFT JOIN marks ON account_id = sender_account_id
    UNION ALL
    SELECT sender_account_id, turn, if(is_due, detected_at, mark), is_due
    FROM (
        SELECT d.*, w.mark, w.mark IS NULL OR d.detected_at >= w.mark + INTERVAL 24 HOURS AS is_due
        FROM walk w JOIN detections d ON d.sender_account_id = w.sender_account_id AND d.turn = w.turn + 1
    )
)
SELECT sender_account_id, transaction_date, daily_count, daily_amount, detected_at AS alerted_at,
       concat_ws(chr(10), '🚨 Fraud Alert 🚨', 'Account: ' || sender_account_id, 'Date: ' || transaction_date,
                 'Daily Transactions: ' || daily_count,
                 'Daily Amount: $' || format('{:,.2f}', daily_amount)) AS message
FROM detections JOIN walk USING (sender_account_id, turn)
WHERE alerts
