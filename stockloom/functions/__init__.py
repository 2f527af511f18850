"""Column expressions: exact arithmetic, calendar periods, row metrics and classifications."""
