SELECT arrived_at::DATE AS arrival_date,
       count(*) AS valid_messages,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 60e6) AS over_minute,
       count(*) FILTER (delay > 3600e6) AS over_hour,
       count(*) FILTER (delay > 86400e6) AS over_day,
       count(*) FILTER (transaction_date < arrived_at::DATE) AS for_earlier_day,
       floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(timestamp) AS delay FROM {{valid_messages}})
GROUP BY ALL
