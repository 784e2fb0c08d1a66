"""Order fact tables used by all downstream analyses."""
