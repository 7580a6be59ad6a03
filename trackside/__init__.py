"""Train-movement analytics on Spark.

Daily ingestion of movement reports (extract, CSV landing, day-partitioned
Parquet table), the staged/joined/fact models, punctuality reports, column
quality checks and streaming variants of the reports, all expressed with the
DataFrame API so that Catalyst plans them and executors do the work.
"""

__all__ = ["schemas", "session"]
