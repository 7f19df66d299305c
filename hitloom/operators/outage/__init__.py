"""Impute a tracking outage from each website's own history, and validate or roll back the repair.

Every imputed event is tagged. Totals within the outage are plausible, but the activity of
individual visitors is synthetic.
"""
