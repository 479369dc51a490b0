"""Storage layer: Parquet tables, CSV folders and scratch space on the shared file system."""
