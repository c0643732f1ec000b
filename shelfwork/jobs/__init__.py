"""Batch jobs that run plans and commit the results to a folder."""
