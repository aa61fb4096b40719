"""Advertising and sales analytics on Apache Spark."""
