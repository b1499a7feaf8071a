"""Structured Streaming jobs that resume from their checkpoints with exactly-once semantics.

No job sets a watermark: files can arrive months late, and late rows must still be processed.
"""
