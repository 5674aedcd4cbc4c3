"""Data sources and sinks: table schemas, the Parquet warehouse, supplier files and published files."""
