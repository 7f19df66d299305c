"""Table definitions, the versioned Parquet store, and sinks for files and queues."""
