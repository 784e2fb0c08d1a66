"""Revenue and review score analysis by product and category."""
