"""Convert raw CSV exports with any schema to typed datasets, dropping empty columns and incomplete rows."""
