SELECT * FROM {{stream_land_deduplicated}} ANTI JOIN landed_transactions USING (transaction_id)
