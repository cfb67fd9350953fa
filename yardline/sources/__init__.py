"""Sources and sinks: parquet folders, CSV files and JDBC databases."""
