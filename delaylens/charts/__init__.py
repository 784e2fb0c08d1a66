"""Chart datasets for the report, ready for any plotting tool without further transformation."""
