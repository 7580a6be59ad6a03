"""Sources and sinks: Parquet tables, the partitioned table, CSV landing, seed, JDBC, catalog."""
