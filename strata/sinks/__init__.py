"""Writers for Parquet datasets, catalog tables and external systems."""
