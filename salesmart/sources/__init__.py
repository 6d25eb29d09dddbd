"""Sources and sinks: CSV exports, Parquet and catalog tables, databases and published releases."""
