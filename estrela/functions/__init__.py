"""Column-level helpers: lenient parsing of dirty text, calendar and age rules."""
