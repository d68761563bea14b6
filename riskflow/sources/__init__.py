"""I/O for tables, raw JSON and CSV files, versioned directories and scratch storage."""
