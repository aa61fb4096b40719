"""Advertising budget allocation and forecasting."""
