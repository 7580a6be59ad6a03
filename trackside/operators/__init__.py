"""Reusable DataFrame operators: filters, lookup joins, aggregates, ranking."""
