"""ledgerlens: rule-based transaction decisioning, ranking reconciliation and post
ingestion as Spark DataFrame jobs that serve batch and Structured Streaming alike."""

__version__ = "0.1.0"
