"""Sources and sinks: Parquet tables, JSON-lines flows, labelled samples."""
