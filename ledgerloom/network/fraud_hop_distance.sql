WITH RECURSIVE links AS MATERIALIZED {{transfer_links}},
reached (account_id, hops, nearest_suspect) USING KEY (account_id) AS (
    SELECT DISTINCT receiver_account_id, 0, receiver_account_id
    FROM {{transfers}} JOIN fraud_reviews USING (transaction_id)
    WHERE confirmed_fraud
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_suspect)
    FROM reached JOIN links ON here = account_id
    WHERE there NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY there
)
SELECT * FROM reached
