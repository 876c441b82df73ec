"""Analytical queries over warehouse tables, whether stored or built on the fly."""
