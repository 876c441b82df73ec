"""Derived columns defined by a mapping of names to SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def with_formulas(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add a column for each name and SQL expression in ``formulas``."""
    return df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in formulas.items()))
