"""Ingest raw requests and hits into stored tables.

Each step adds columns to rows with the raw hit schema and drops none, so that a job can
quarantine rejected rows along with the rejection reason.
"""
