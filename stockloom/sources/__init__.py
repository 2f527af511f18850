"""I/O for input tables, landing directories, the warehouse and scratch storage."""
