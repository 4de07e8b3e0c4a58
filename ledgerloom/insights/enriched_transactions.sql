SELECT transaction_id, timestamp, transaction_type, sender_account_id, amount,
       customer_id, full_name, customer_segment, income_category, signed_amount,
       hour(timestamp)::INTEGER AS hour, (dayofweek(timestamp) + 1)::INTEGER AS day_of_week,
       CASE WHEN hour(timestamp) < 9 THEN 'early_morning'
            WHEN hour(timestamp) < 18 THEN 'business' ELSE 'evening' END AS time_band
FROM {{attributed_transactions}}
