"""Column expressions for timestamps, text, URLs, IP addresses, JSON, ids and event rows."""
