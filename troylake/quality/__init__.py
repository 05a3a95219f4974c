"""Data quality checks and audits for the quote feed, raw zone, silver loads and star schema."""
