SELECT transaction_date, count(*) AS counted_rows, sum(amount)::DECIMAL(20, 2) AS counted_amount,
       count(*) FILTER (arrived_at >= '2024-04-01 00:00:00+00') AS landed_rows,
       sum(if(arrived_at >= '2024-04-01 00:00:00+00', amount, 0))::DECIMAL(20, 2) AS landed_amount
FROM {{valid_messages}}
GROUP BY ALL
