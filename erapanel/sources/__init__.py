"""Readers and writers for input tables, CSV files, dataset versions, live rounds and models."""
