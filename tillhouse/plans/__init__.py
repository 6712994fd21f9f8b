"""Batch jobs that populate the warehouse: extract, transform, load and report, run individually or end to end."""
