"""Incremental table maintenance with Structured Streaming.

The jobs in ``counts``, ``visits`` and ``loading`` stay exact for arbitrarily late data because
they keep their state in date-partitioned tables. Each micro-batch scans the affected partitions
and shuffles only the stored rows with matching keys.

The views in ``live_minutes`` and ``live_visits`` are computed directly from hits with bounded
lateness. Their state is kept in Spark's state store and expires, so it does not grow with history.
"""
