"""Data sources: Parquet datasets and the drop folder of CSV exports."""
