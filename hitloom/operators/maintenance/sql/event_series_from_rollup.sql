SELECT * FROM {{event_series}}
