"""The strict point-in-time fact table, in which no rule is applied retroactively."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    date_add,
    greatest,
    least,
    lit,
    struct,
)

from factvintage.functions.identifiers import is_annual_report
from factvintage.functions.numbers import is_scale_shift
from factvintage.functions.periods import (
    FUNDAMENTAL_GRAINS,
    NINE_MONTH_DAYS,
    YEAR_DAYS,
    is_duration_in_range,
)
from factvintage.functions.validity import is_empty_window
from factvintage.models.derived import (
    to_fourth_quarter_versions,
    filter_flow_metrics,
    compute_quarter_differences,
)
from factvintage.models.fundamentals import VERSION_COLUMNS
from factvintage.models.mapping import FACT_KEY_COLUMNS, filter_flow_tags
from factvintage.models.versions import (
    VERSION_ID_COLUMNS,
    fact_history_window,
    with_version_ids,
)
from factvintage.operators.joins import join_null_safe
from factvintage.session import set_aside
from factvintage.settings import Settings

_COLUMNS = [
    *(name for name in VERSION_COLUMNS if name != "is_scale_error"),
    "scale_error_from",
]


def strict_fundamentals(
    versions: DataFrame,
    staged_facts: DataFrame,
    concept_map: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build annual, quarterly and instant fact versions without look-ahead bias.

    A twelve-month period is a fiscal year only once a 10-K has reported it. A derived fourth
    quarter is valid until the company reports that quarter. Scale errors are treated like any
    other value, and ``scale_error_from`` is the date a correction revealed the error.
    """
    is_annual = col("period_grain") == "annual"
    twelve_month_facts = filter_flow_tags(staged_facts, concept_map).filter(
        is_duration_in_range(YEAR_DAYS)
    )
    annual_report_facts = twelve_month_facts.filter(is_annual_report(col("form")))
    annual_from_dates = annual_report_facts.groupBy(*FACT_KEY_COLUMNS).agg(
        date_add(F.min("filed_date"), 1).alias("annual_from")
    )
    flagged_versions = versions.withColumn(
        "scale_error_from", _scale_error_detection_date(settings.scale_log_tolerance)
    )
    adjusted_versions = set_aside(
        join_null_safe(flagged_versions, annual_from_dates, FACT_KEY_COLUMNS, "left")
        .withColumn("valid_from", greatest("valid_from", "annual_from"))
        .filter(~is_empty_window())
        .select(*_COLUMNS)
        .drop(*VERSION_ID_COLUMNS)
    )
    strict_versions = with_version_ids(adjusted_versions)
    quarters = strict_versions.filter(col("period_grain") == "quarter")
    reported_from_dates = quarters.groupBy(*FACT_KEY_COLUMNS).agg(
        F.min("valid_from").alias("reported_from")
    )
    derived = to_fourth_quarter_versions(
        compute_quarter_differences(
            filter_flow_metrics(strict_versions, concept_map),
            is_annual,
            is_duration_in_range(NINE_MONTH_DAYS),
        )
        .join(reported_from_dates, list(FACT_KEY_COLUMNS), "left")
        .withColumn("valid_to", least("valid_to", "reported_from"))
        .filter(~is_empty_window())
    ).withColumns(
        {"is_tag_switch": lit(False), "scale_error_from": lit(None).cast("date")}
    )
    reported = strict_versions.filter(col("period_grain").isin(*FUNDAMENTAL_GRAINS))
    return reported.selectExpr(*_COLUMNS, "false AS is_derived").union(
        derived.selectExpr(*_COLUMNS, "true AS is_derived")
    )


def _scale_error_detection_date(log_tolerance: float) -> Column:
    """Return ``valid_from`` of the fact's first later version that differs by a power of 1,000."""
    full_history_window = fact_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history = collect_list(struct("valid_from", "value")).over(full_history_window)

    def is_scale_correction(version: Column) -> Column:
        is_later = version["valid_from"] > col("valid_from")
        return is_later & is_scale_shift(col("value"), version["value"], log_tolerance)

    return array_min(F.filter(history, is_scale_correction)["valid_from"])
