"""Column expressions for comparing reported amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, log10, rint, try_divide

MILLION = 1e6
BILLION = 1e9


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinity. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def exceeds_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether two amounts differ by more than ``tolerance`` times the larger magnitude."""
    return F.abs(left - right) > greatest(F.abs(left), F.abs(right)) * tolerance


def is_scale_shift(old: Column, new: Column, log_tolerance: float) -> Column:
    """Check whether two amounts differ by a power of 1,000. False if either is zero or null."""
    log_ratio = log10(F.abs(try_divide(new, old)))
    exponent = rint(log_ratio / 3) * 3
    return coalesce(
        (exponent != 0) & (F.abs(log_ratio - exponent) < log_tolerance), lit(False)
    )


def relative_change(old: Column, new: Column) -> Column:
    """Return the signed change as a fraction of ``abs(old)``, or null if ``old`` is zero."""
    return try_divide(new - old, F.abs(old))


def percentage(part: Column, total: Column, decimals: int) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is zero."""
    return F.round(try_divide(part * 100.0, total), decimals)
