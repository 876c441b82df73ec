"""Warehouse table models, defined as DataFrame transformations."""
