"""Ingest source tables into the warehouse and run all downstream jobs from it."""
