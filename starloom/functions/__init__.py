"""Column expressions: period keys, money formatting and banding rules."""
