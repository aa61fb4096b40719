"""Reports and data loads, organized by subject area.

In each package, `jobs` contains the entry points, which take a session and a source and handle reading and
publishing. The other modules contain DataFrame transformations, and `sql` provides equivalent DuckDB queries
that the tests use as a reference.
"""
