"""Reading the feeds and writing results: raw tables, CSV files, the output store."""
