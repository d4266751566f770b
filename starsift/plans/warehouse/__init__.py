"""Loading, validating and exporting the star schema."""
