WITH landed_transactions AS (
    SELECT * FROM source_transactions WHERE timestamp IS NOT NULL AND sender_account_id IS NOT NULL AND amount <> 0
)
SELECT * FROM {{top_customers}}
