"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that publish tables write to a new warehouse in the shared directory. Each module has a companion
``<module>_sql`` with an independent DuckDB SQL reference implementation, and the tests compare the two.
"""

from datetime import date

# Default run date, fixed so that query results are reproducible.
RUN_DATE = date(2025, 5, 9)
