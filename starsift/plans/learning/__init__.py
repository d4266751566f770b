"""Models trained on the reviews."""
