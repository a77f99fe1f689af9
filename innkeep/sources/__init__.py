"""Sources and sinks: declared schemas, Parquet tables, CSV, Excel workbooks and JDBC."""
