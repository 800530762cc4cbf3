"""Batch jobs that chain operators and publish their results."""
