"""Column-level functions: dates and calendar, text folding, finance, rule tables."""
