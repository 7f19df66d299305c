"""Jobs and reports, grouped by domain.

Each domain's modules take and return DataFrames. Its ``queries`` module binds them to a folder of
tables with preset parameters, and its ``sql`` folder specifies the expected query results.
"""
