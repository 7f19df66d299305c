"""Web and product analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``plans`` provides
skew-safe query patterns shared by operators, ``operators`` contains the jobs and reports grouped
by domain, and ``streaming`` updates tables incrementally from streams.
"""

__version__ = "0.1.0"
