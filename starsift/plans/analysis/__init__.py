"""Queries for the CSV input and the jobs that analyse it."""
