"""Trends and biases in the landed reviews."""
