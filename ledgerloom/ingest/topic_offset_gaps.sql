SELECT topic_partition,
       topic_offset + 1 AS first_missing,
       lead(topic_offset) OVER w - 1 AS last_missing,
       lead(topic_offset) OVER w - topic_offset - 1 AS missing_count,
       arrived_at AS stopped_at,
       lead(arrived_at) OVER w AS resumed_at
FROM txn_messages
WINDOW w AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0
