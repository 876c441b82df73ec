"""Predicates on validity windows.

A window is the pair of date columns ``valid_from`` (inclusive) and ``valid_to`` (exclusive,
null if open-ended).
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def is_valid_on(as_of_date: Column | date) -> Column:
    """Check whether the row's validity window contains ``as_of_date``."""
    return (col("valid_from") <= as_of_date) & ends_after(as_of_date)


def ends_after(as_of_date: Column | date) -> Column:
    """Check whether the row's validity window is open-ended or ends after ``as_of_date``."""
    return col("valid_to").isNull() | (col("valid_to") > as_of_date)


def is_empty_window() -> Column:
    """Check whether the validity window ends on or before its start date. Never null."""
    return coalesce(col("valid_to") <= col("valid_from"), lit(False))
