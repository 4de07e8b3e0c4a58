WITH landed_transactions AS {{stream_land_valid}}
SELECT * FROM {{daily_activity_flags}}
