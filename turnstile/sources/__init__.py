"""Sources and sinks: delimited text, Parquet, the catalog, JDBC databases and versioned tables."""
