WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY sender_account_id, date_trunc('month', timestamp), device_type) AS uses
    FROM landed_transactions
)
SELECT sender_account_id, year(timestamp::DATE)::INTEGER AS year, month(timestamp)::INTEGER AS month,
       count(*) AS monthly_transactions,
       sum(amount)::DECIMAL(20, 2) AS monthly_volume,
       count(DISTINCT transaction_type) AS transaction_type_diversity,
       first(device_type ORDER BY uses DESC, device_type) FILTER (device_type IS NOT NULL) AS primary_device,
       count(device_type) AS device_usage_count
FROM counted
GROUP BY ALL
