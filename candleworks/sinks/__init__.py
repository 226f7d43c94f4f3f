"""Output sinks: date-partitioned Parquet tables, per-run outputs, the run log and a SQL warehouse."""
