"""Load monthly taxi trip Parquet files into raw, silver, quarantine and star schema tables."""
