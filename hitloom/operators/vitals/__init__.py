"""Web vitals: percentiles of stored measurements, and scores from raw browser entries."""
