"""Sources and sinks: the Parquet catalogue, stored logs and delimited text files."""
