"""Reports on silver and gold. Each takes DataFrames, materialized or not, and returns a DataFrame.

Rows are aggregated before any window or join, so a skewed key costs no more than any other.
Windows then run over the months of one key or over a classification's codes.
"""
