"""Batch jobs and pipelines that write the staging, bronze, silver and gold layers."""
