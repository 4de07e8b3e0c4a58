SELECT * EXCLUDE (topic_partition, topic_offset, arrived_at)
FROM {{valid_messages}}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, topic_partition, topic_offset) = 1
