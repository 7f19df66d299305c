"""Orders and their revenue. Amounts stay decimal and currencies are never converted."""
