WITH detections AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sender_account_id ORDER BY arrival) AS turn FROM {{arrival_crossings}}
), marks AS (
    SELECT * FROM alert_marks
)
SELECT * FROM {{alerts_after_cooldown}}
