WITH bought AS (
    SELECT sender_account_id, product_name, count(*) OVER (PARTITION BY product_name) AS buyers
    FROM (SELECT DISTINCT sender_account_id, product_name FROM landed_transactions WHERE product_name IS NOT NULL)
)
SELECT a.product_name,
       row_number() OVER (PARTITION BY a.product_name ORDER BY count(*) DESC, b.product_name)::INTEGER AS rank,
       b.product_name AS related_product,
       count(*) AS shared_accounts,
       count(*) * (SELECT count(DISTINCT sender_account_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.sender_account_id = b.sender_account_id AND a.product_name <> b.product_name
GROUP BY a.product_name, b.product_name, a.buyers, b.buyers
HAVING count(*) >= 2
QUALIFY rank <= 5
