"""Data sources and storage: export files, Parquet directories and the warehouse."""
