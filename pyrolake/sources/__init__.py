"""Sources and sinks: CSV feeds, the Parquet lake, landed feed text."""
