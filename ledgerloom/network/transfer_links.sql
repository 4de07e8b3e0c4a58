SELECT DISTINCT unnest([sender_account_id, receiver_account_id]) AS here,
                unnest([receiver_account_id, sender_account_id]) AS there
FROM {{transfers}}
