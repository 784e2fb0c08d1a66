"""Seller delivery performance and the business impact of late deliveries."""
