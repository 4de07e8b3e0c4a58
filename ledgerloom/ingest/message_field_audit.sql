WITH objects AS (
    SELECT * FROM {{parsed_messages}} WHERE body IS NOT NULL
), declared AS (
    SELECT unnest(['transaction_id', 'timestamp', 'transaction_type', 'sender_account_id', 'receiver_account_id',
                   'amount', 'transaction_fee', 'subtype', 'device_type', 'location', 'product_name',
                   'product_amount', 'transaction_message']) AS field
), present AS (
    SELECT field, json_type(body, '/' || field) = 'NULL' AS is_null,
           CASE field WHEN 'timestamp' THEN timestamp IS NULL
                      WHEN 'amount' THEN amount IS NULL
                      WHEN 'transaction_fee' THEN transaction_fee IS NULL
                      WHEN 'product_amount' THEN product_amount IS NULL
                      ELSE FALSE END AS is_lost
    FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS field FROM objects)
)
SELECT field, field IN (SELECT field FROM declared) AS declared,
       (SELECT count(*) FROM objects) - count(is_null) AS missing_count,
       count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (NOT is_null AND is_lost) AS unreadable_count,
       count(*) FILTER (NOT is_null AND NOT is_lost) AS readable_count
FROM (SELECT * FROM present UNION ALL BY NAME SELECT * FROM declared)
GROUP BY field
