"""Readers and writers for the warehouse, delivered files, batch files and relational databases."""
