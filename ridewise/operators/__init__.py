"""Reusable DataFrame operators: relational steps, aggregates, windows, reshaping,
profiling, association, encoding and metrics."""
