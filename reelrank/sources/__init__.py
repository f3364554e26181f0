"""Table I/O: Parquet, CSV click files, JSON responses and versioned output directories."""
