"""Batch reports on traffic, sales and data quality."""
