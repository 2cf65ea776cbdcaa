"""Table schemas, Parquet and CSV loading, versioned tables."""
