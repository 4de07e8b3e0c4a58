WITH arrived AS {{stream_land_valid}},
together AS (SELECT * FROM landed_transactions UNION ALL SELECT * FROM arrived)
SELECT *, EXISTS (
    SELECT 1 FROM arrived a
    WHERE a.sender_account_id = m.sender_account_id AND year(a.transaction_date) = m.year
      AND month(a.transaction_date) = m.month
) AS refreshed
FROM (WITH landed_transactions AS (SELECT * FROM together) SELECT * FROM {{account_monthly}}) m
