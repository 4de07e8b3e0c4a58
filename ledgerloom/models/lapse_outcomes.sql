-- The customers that customer_lapse_model scores, and whether they lapsed.
SELECT customer_id, count(*) FILTER (day BETWEEN -60 AND -1) AS recent_transactions,
       count(*) FILTER (day BETWEEN 0 AND 29) = 0 AS lapsed
FROM (SELECT *, timestamp::DATE - DATE '2024-02-17' AS day FROM {{attributed_transactions}})
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING recent_transactions > 0
