"""logsift: HTTP access-log analytics on Spark, in batch and as Structured Streaming jobs."""

__version__ = "0.1.0"
