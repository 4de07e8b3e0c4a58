WITH arrived AS {{stream_land_valid}},
together AS (SELECT * FROM landed_transactions UNION ALL SELECT * FROM arrived)
SELECT *, EXISTS (
    SELECT 1 FROM arrived LEFT JOIN bank_accounts a ON a.account_id = sender_account_id
    WHERE a.account_id IS NOT DISTINCT FROM b.account_id
) AS refreshed
FROM (WITH landed_transactions AS (SELECT * FROM together) SELECT * FROM {{account_balance}}) b
