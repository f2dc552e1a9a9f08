"""Readers and writers for input tables, CSV files, the table store and scratch space."""
