"""Reusable DataFrame transformations for the jobs."""
