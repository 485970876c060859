"""Batch jobs that take storage locations, run operators and persist the results."""
