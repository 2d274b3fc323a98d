"""I/O for input tables, feed responses, exports and upsert tables."""
