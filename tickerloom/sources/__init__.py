"""Readers and writers for raw tables, source files, published tables and SQL databases."""
