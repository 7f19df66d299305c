"""Visitor-level operators: profiles, recent activity and sessionization."""
