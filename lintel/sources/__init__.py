"""Readers and writers for source tables, published tables, workbooks, text exports and databases."""
