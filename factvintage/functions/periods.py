"""Column expressions for dates and reporting period durations."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, datediff, expr, last_day, lit, rlike

# Inclusive day ranges, wide enough for 52/53-week fiscal calendars.
QUARTER_DAYS = (80, 100)
HALF_YEAR_DAYS = (170, 195)
NINE_MONTH_DAYS = (260, 285)
YEAR_DAYS = (350, 380)

# Analysts compare the fundamental period grains; the others are only used to derive them.
FUNDAMENTAL_GRAINS = ("annual", "quarter", "instant")
ALL_GRAINS = (*FUNDAMENTAL_GRAINS, "year_to_date", "trailing_twelve_months")

_PERIOD_DAYS = "datediff(period_end, period_start) + 1"
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def is_iso_date(column: str) -> Column:
    """Check whether a string is a valid yyyy-MM-dd date. A cast alone also accepts '2019-1'."""
    return rlike(column, lit(_ISO_DATE)) & expr(
        f"try_cast({column} AS date) IS NOT NULL"
    )


def period_days() -> Column:
    """Count the days from ``period_start`` to ``period_end``, inclusive. Null for an instant."""
    return expr(_PERIOD_DAYS)


def is_duration_in_range(day_range: tuple[int, int]) -> Column:
    """Check whether the row's period duration is within the inclusive ``day_range``."""
    min_days, max_days = day_range
    return expr(f"{_PERIOD_DAYS} >= {min_days} AND {_PERIOD_DAYS} <= {max_days}")


def is_date_diff_in_range(
    start: Column | str, end: Column | str, day_range: tuple[int, int]
) -> Column:
    """Check whether ``end - start``, in days, is within the inclusive ``day_range``."""
    return datediff(end, start).between(*day_range)


def shift_month_end(date_col: Column | str, months: Column | int) -> Column:
    """Add ``months`` to ``date_col`` and return the last day of the resulting month."""
    return last_day(add_months(date_col, months))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would shift it by the session time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
