"""Reading input datasets and export files, and writing restart-safe Parquet tables."""
