"""Pre-load data quality checks and post-load reconciliation for deliveries."""
