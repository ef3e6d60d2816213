"""Sources and sinks: base-table readers, raw CSV deliveries, Parquet storage."""
