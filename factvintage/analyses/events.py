"""Versioning and as-of operators applied to a generic event log instead of filings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from factvintage.functions.numbers import is_finite
from factvintage.operators.as_of import as_of_join
from factvintage.operators.versioning import build_version_history

_SERIES_KEY = ("user_id", "event_type")


def build_value_versions(events: DataFrame, tolerance: float) -> DataFrame:
    """Build the value history per user and event type from the last event of each day."""
    valid_events = (
        _with_day(events)
        .dropna(subset=[*_SERIES_KEY, "day"])
        .filter(is_finite(col("value")))
    )
    latest_first = [desc("event_id"), desc("value")]
    return build_version_history(
        valid_events, _SERIES_KEY, "day", latest_first, tolerance
    ).select(
        *_SERIES_KEY,
        "version_number",
        "value",
        "times_reported",
        "valid_from",
        "valid_to"
    )


def join_versions_as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each event to the version of its series known at the start of the event's day."""
    column_mapping = {"version_number": "known_version", "value": "known_value"}
    result_columns = list(column_mapping.values())
    renamed_versions = versions.withColumnsRenamed(column_mapping)
    joined = as_of_join(
        _with_day(events), renamed_versions, _SERIES_KEY, "day", result_columns
    )
    return joined.select("event_id", *_SERIES_KEY, *result_columns)


def _with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", col("ts").cast("date"))
