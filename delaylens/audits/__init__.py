"""Audits for data quality issues that remain after cleaning and distort the metrics."""
