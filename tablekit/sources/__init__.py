"""Sources and sinks: Parquet tables with declared schemas, CSV, JDBC,
generated columns and Arrow hand-off to pandas."""
