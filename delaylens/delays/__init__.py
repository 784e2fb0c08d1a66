"""Reports on the causes of delivery delays and their impact on reviews and revenue."""
