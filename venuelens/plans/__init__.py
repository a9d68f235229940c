"""Queries and jobs over the input tables, one module per domain."""
