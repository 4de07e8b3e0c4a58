WITH usable AS (
    SELECT *, timestamp::DATE AS transaction_date
    FROM source_transactions
    WHERE timestamp IS NOT NULL AND sender_account_id IS NOT NULL AND amount IS NOT NULL
)
SELECT * FROM landed_transactions ANTI JOIN usable USING (transaction_id)
UNION ALL
SELECT * FROM usable
