"""Writers for Parquet tables, database tables and the log topic."""
