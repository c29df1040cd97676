"""Reusable DataFrame operators: deduplication, history, keys, joins, ranking and checks."""
