"""Readers and writers for source CSV files, stored tables, exports and relational databases."""
