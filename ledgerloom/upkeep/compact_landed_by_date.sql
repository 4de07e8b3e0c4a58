SELECT transaction_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(amount)::DECIMAL(20, 2) AS amount_after, count(DISTINCT transaction_id) AS ids_after
FROM (SELECT *, count(*) AS copies FROM landed_transactions GROUP BY ALL)
GROUP BY ALL
