SELECT * EXCLUDE (topic_partition, topic_offset, arrived_at) FROM {{valid_messages}}
