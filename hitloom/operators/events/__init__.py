"""Custom events: rankings, time series and the searchable activity log."""
