"""Data sources and sinks: files, folders, tables and the catalog."""
