"""The central fact table: every version of each annual, quarterly and balance-sheet value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from factvintage.functions.periods import FUNDAMENTAL_GRAINS
from factvintage.models.versions import FACT_VALUE_COLUMNS

# Version columns included in the fact table.
VERSION_COLUMNS = (
    "version_id",
    "fact_key",
    "version_number",
    *FACT_VALUE_COLUMNS,
    "valid_from",
    "valid_to",
    "is_current",
    "is_restatement",
    "is_tag_switch",
    "is_scale_error",
)


def select_reported_fundamentals(versions: DataFrame) -> DataFrame:
    """Select the directly reported facts, which include all annual and balance-sheet values."""
    reported = versions.filter(col("period_grain").isin(*FUNDAMENTAL_GRAINS))
    return reported.selectExpr(*VERSION_COLUMNS, "false AS is_derived")


def build_fundamentals(versions: DataFrame, fourth_quarters: DataFrame) -> DataFrame:
    """Union reported versions with derived fourth quarters. Scale errors are kept and flagged."""
    default_flags = {"is_tag_switch": lit(False), "is_scale_error": lit(False)}
    derived = fourth_quarters.withColumns(default_flags)
    return select_reported_fundamentals(versions).unionByName(
        derived.selectExpr(*VERSION_COLUMNS, "true AS is_derived")
    )
