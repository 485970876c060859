"""Denormalize a relational film catalog into nested, searchable documents and keep them in sync using Spark."""
