"""Data sources and sinks: feed tables, the item export, Parquet stores, CSV and JDBC."""
