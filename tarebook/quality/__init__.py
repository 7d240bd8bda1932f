"""Data quality checks on the feed and stored shipments that assess the report's reliability."""
