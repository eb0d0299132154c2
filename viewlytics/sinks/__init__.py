"""Writers: Parquet datasets, versioned tables and table maintenance."""
