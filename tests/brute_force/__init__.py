"""Slow, row-by-row reference implementations of jobs that are hard to express in SQL."""
