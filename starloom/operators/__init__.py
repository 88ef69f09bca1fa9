"""Reusable DataFrame operators: cleaning, dimensions, subtotals, windows, checks."""
