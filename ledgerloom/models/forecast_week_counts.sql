-- The hours that hourly_flow_forecast predicts, with their actual counts and those of the week before.
WITH hours AS (
    SELECT transaction_type, TIMESTAMPTZ '2024-03-11 00:00:00+00' + to_hours(unnest(range(168))) AS hour_start
    FROM (SELECT DISTINCT transaction_type FROM landed_transactions WHERE timestamp < '2024-03-11 00:00:00+00')
), counts AS (
    SELECT transaction_type AS type, date_trunc('hour', timestamp) AS hour, count(*) AS n
    FROM landed_transactions
    GROUP BY ALL
)
SELECT hours.*, coalesce(this.n, 0) AS actual_count, coalesce(earlier.n, 0) AS last_week_count
FROM hours
LEFT JOIN counts this ON this.type IS NOT DISTINCT FROM transaction_type AND this.hour = hour_start
LEFT JOIN counts earlier
       ON earlier.type IS NOT DISTINCT FROM transaction_type AND earlier.hour = hour_start - INTERVAL 168 HOURS
