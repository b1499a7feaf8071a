"""Named queries that run each job and report end to end on an export of the lake's inputs.

Every query takes a SparkSession and the export folder, and returns a DataFrame. Queries that write
data use a new folder under the cluster's shared folder and register their tables in `silver_db`
and `gold_db` in the session's catalog, so run them against a sandbox catalog.

The `sql` folder has DuckDB reference implementations of most queries, which tests compare against.
"""
