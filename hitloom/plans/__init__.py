"""Reusable query plans that stay distributed under heavy key skew."""
