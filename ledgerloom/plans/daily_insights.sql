SELECT step, table_name, row_count, control_total::DECIMAL(20, 2) AS control_total
FROM (
    SELECT 1 AS step, 'bank_customers' AS table_name, count(*) AS row_count, NULL AS control_total FROM bank_customers
    UNION ALL SELECT 2, 'bank_accounts', count(*), NULL FROM bank_accounts
    UNION ALL SELECT 3, 'insight_top_customers', count(*), sum(total_amount) FROM {{top_customers}}
    UNION ALL SELECT 4, 'customer_segments_analysis', count(*), sum(total_amount) FROM {{customer_segments}}
    UNION ALL SELECT 5, 'customer_activity_patterns', count(*), sum(total_amount) FROM {{customer_activity}}
    UNION ALL SELECT 6, 'account_balance_trends', count(*), sum(current_balance) FROM {{account_balance}}
    UNION ALL SELECT 7, 'account_monthly_activity', count(*), sum(monthly_volume) FROM {{account_monthly}}
    UNION ALL SELECT 8, 'device_usage_analysis', count(*), sum(total_amount) FROM {{device_usage}}
    UNION ALL SELECT 9, 'product_location_analysis', count(*), sum(total_amount) FROM {{product_location}}
    UNION ALL SELECT 10, 'transaction_flow_patterns', count(*), sum(total_amount) FROM {{transaction_flow}}
    UNION ALL SELECT 11, 'time_based_analysis', count(*), NULL FROM {{time_based}}
)
