"""Traffic reports: summary metrics, time series, rankings, channels and real-time activity."""
