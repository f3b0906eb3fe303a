"""dayledger: date-partitioned event logs on Spark.

Raw JSON Lines land in date folders; jobs validate and deduplicate them into
a curated Parquet table, build daily metrics, keep an append-only audit
table, and can run as one date, a backfill, or a continuous stream.
"""

__version__ = "0.1.0"
