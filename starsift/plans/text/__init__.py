"""Text cleaning, sentiment scoring and theme assignment for individual reviews."""
