"""Data quality tests. Each test is a query that returns the violating rows."""
