SELECT DISTINCT ON (website_id, session_id, data_key) *
FROM session_data
ORDER BY created_at DESC, write_id DESC
