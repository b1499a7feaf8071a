"""Query service for the gold layer: validated, read-only SQL for one request or a request log."""
