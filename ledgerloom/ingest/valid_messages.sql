SELECT * EXCLUDE (payload, body, reason) FROM {{parsed_messages}} WHERE reason IS NULL
