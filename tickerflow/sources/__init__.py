"""I/O for input tables, topics, stored tables, the catalog and scratch space."""
