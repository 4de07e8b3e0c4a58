-- The true numbers that approx_product_reach estimates.
SELECT 2 * grouping(product_name) + grouping(location) AS total_level, product_name, location,
       count(*) AS transaction_count, count(DISTINCT sender_account_id) AS accounts
FROM landed_transactions
WHERE product_name IS NOT NULL
GROUP BY CUBE (product_name, location)
