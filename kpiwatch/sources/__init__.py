"""Sources and sinks: declared schemas, Parquet tables, CSV tower exports, KPI events."""

from kpiwatch.sources.tables import new_run_dir, read_table, shared_dir, table_path, write_table

__all__ = ["new_run_dir", "read_table", "shared_dir", "table_path", "write_table"]
