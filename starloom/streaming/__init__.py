"""Structured Streaming jobs: the sales fact and daily order totals kept
current while order headers arrive."""
