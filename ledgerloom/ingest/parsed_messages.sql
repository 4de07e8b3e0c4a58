-- Every message with its typed fields and the reason why it is invalid, if it is.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM txn_messages
), typed AS (
    SELECT topic_partition, topic_offset, arrived_at, payload, body,
           body ->> 'transaction_id' AS transaction_id,
           CASE WHEN regexp_matches(body ->> 'timestamp', '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d')
                THEN TRY_CAST(body ->> 'timestamp' AS TIMESTAMPTZ) END AS timestamp,
           body ->> 'transaction_type' AS transaction_type,
           body ->> 'sender_account_id' AS sender_account_id,
           body ->> 'receiver_account_id' AS receiver_account_id,
           TRY_CAST(body ->> 'amount' AS DECIMAL(10, 2)) AS amount,
           TRY_CAST(body ->> 'transaction_fee' AS DECIMAL(10, 2)) AS transaction_fee,
           body ->> 'subtype' AS subtype,
           body ->> 'device_type' AS device_type,
           body ->> 'location' AS location,
           body ->> 'product_name' AS product_name,
           TRY_CAST(body ->> 'product_amount' AS DECIMAL(10, 2)) AS product_amount,
           body ->> 'transaction_message' AS transaction_message
    FROM objects
)
SELECT *, timestamp::DATE AS transaction_date,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN transaction_id IS NULL THEN 'no_transaction_id'
            WHEN sender_account_id IS NULL THEN 'no_sender'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason
FROM typed
