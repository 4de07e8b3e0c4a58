WITH detections AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sender_account_id ORDER BY detected_at) AS turn
    FROM {{fraud_first_crossing}}
), marks AS (
    SELECT NULL::VARCHAR AS account_id, NULL::TIMESTAMPTZ AS last_alert_at
)
SELECT * FROM {{alerts_after_cooldown}}
