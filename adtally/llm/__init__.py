"""Text corpus preparation for LLM training: filtering, deduplication, tokenisation, packing and archiving.

Operators are functions on DataFrames. `jobs` applies each one to a directory of corpus tables.
Nothing else in the library depends on this subpackage.
"""
