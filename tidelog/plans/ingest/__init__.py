"""Log ingestion: parsing, publishing, filtering and data quality checks."""
