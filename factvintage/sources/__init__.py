"""Readers and writers for input tables, JSON documents, CSV files and the warehouse."""
