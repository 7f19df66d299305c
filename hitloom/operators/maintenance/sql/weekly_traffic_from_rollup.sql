SELECT * FROM {{weekly_traffic}}
