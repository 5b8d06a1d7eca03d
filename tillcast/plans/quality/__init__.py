"""Data quality checks for raw order lines."""
