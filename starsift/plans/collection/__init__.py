"""Collecting, parsing and cleaning reviews."""
