SELECT * FROM {{upsert_session_properties}}
