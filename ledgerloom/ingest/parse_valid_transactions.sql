SELECT * EXCLUDE (arrived_at) FROM {{valid_messages}}
