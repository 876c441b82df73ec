"""Validation rules for raw facts entering the warehouse, for both batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull

from factvintage.functions.identifiers import PERIODIC_FORMS
from factvintage.functions.logic import all_of, first_matching_label
from factvintage.functions.numbers import is_finite
from factvintage.functions.periods import is_iso_date

# Deduplication key: rows that match on these columns are duplicates of one value in one filing.
REPORTED_VALUE_KEY = (
    "cik",
    "concept",
    "unit",
    "period_start",
    "period_end",
    "accession_number",
)

_KEY_COLUMNS = ("ticker", "cik", "concept", "unit", "accession_number")
_DATE_COLUMNS = ("period_start", "period_end", "filed_date")


def _validation_rules() -> dict[str, Column]:
    """Return non-null validity predicates keyed by rejection reason, in order of precedence."""
    is_valid_start = isnull("period_start") | is_iso_date("period_start")
    return {
        "missing_key": expr(
            " AND ".join(f"{name} IS NOT NULL" for name in _KEY_COLUMNS)
        ),
        "bad_form": isnotnull("form") & col("form").isin(*PERIODIC_FORMS),
        "bad_date": is_valid_start
        & is_iso_date("period_end")
        & is_iso_date("filed_date"),
        "bad_value": is_finite(col("value")),
    }


def is_valid_fact() -> Column:
    """Return whether a raw fact passes every validation rule. The result is never null."""
    return all_of(_validation_rules().values())


def accepted(raw: DataFrame) -> DataFrame:
    """Return the raw facts that pass validation, with date strings cast to dates."""
    date_casts = {name: expr(f"try_cast({name} AS date)") for name in _DATE_COLUMNS}
    return raw.filter(is_valid_fact()).withColumns(date_casts)


def get_rejected_facts(raw: DataFrame) -> DataFrame:
    """Return invalid raw facts unchanged, with a ``reason`` naming the first failed rule."""
    reason = first_matching_label(
        {name: ~is_valid for name, is_valid in _validation_rules().items()}
    )
    return raw.withColumn("reason", reason).filter(col("reason").isNotNull())
