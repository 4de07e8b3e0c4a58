SELECT * EXCLUDE (arrival) FROM {{arrival_crossings}}
