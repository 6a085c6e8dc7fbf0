"""Event-stream analytics on Spark DataFrames and Structured Streaming.

The same column expressions and DataFrame operators serve batch tables and
streams: windowed averages with watermarks, latest-value state that can be
read back as a table, filtering with an audit trail, fan-out to several
outputs, restartable Parquet landing, and topic pipelines that convert
schema-tagged Avro messages and record their lineage.
"""

__all__ = ["schemas"]
