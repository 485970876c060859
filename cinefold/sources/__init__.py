"""Readers and writers for catalog sources, stored tables, watermarks, bulk files and scratch space."""
