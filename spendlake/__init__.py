"""Spendlake: a PySpark lakehouse for public spending data, from CSV ingestion to query serving."""
