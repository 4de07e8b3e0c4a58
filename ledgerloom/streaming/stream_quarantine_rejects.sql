SELECT topic_partition, topic_offset, arrived_at, payload, reason FROM {{parsed_messages}} WHERE reason IS NOT NULL
