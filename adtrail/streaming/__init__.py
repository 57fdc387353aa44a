"""Reports kept current from tables that arrive as streams of Parquet files."""
