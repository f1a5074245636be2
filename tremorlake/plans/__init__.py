"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

They run the library's reports, searches and jobs on the tables in that directory; queries that write
output use a new working directory. Each module has a companion <module>_sql.py with equivalent
DuckDB SQL, which the tests use as an independent reference implementation.
"""
