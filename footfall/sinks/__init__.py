"""Writers for partitioned Parquet tables, the audit log and paginated exports."""
