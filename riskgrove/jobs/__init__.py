"""Batch jobs with caller-supplied input and output locations."""
