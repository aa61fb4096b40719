"""Structured Streaming jobs that incrementally update warehouse tables.

Data can arrive arbitrarily late, so the jobs use no watermarks and never drop late rows. State is kept in the
warehouse tables rather than in a state store, which would grow without bound.
"""
