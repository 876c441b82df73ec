"""Values derived from multiple facts. Each is valid only while all its inputs are valid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    equal_null,
    lit,
    row_number,
    try_divide,
    when,
)

from factvintage.functions.identifiers import surrogate_key
from factvintage.functions.logic import all_of
from factvintage.functions.periods import (
    HALF_YEAR_DAYS,
    NINE_MONTH_DAYS,
    QUARTER_DAYS,
    is_date_diff_in_range,
    is_duration_in_range,
)
from factvintage.models.mapping import FACT_KEY_COLUMNS, flow_tags
from factvintage.models.versions import FACT_VALUE_COLUMNS
from factvintage.operators.intervals import join_overlapping
from factvintage.session import materialize

_QUARTER_END_KEY = ("cik", "metric", "period_end")


def exclude_scale_errors(versions: DataFrame) -> DataFrame:
    """Filter out versions flagged as scale errors, which calculations must not use."""
    return versions.filter(~col("is_scale_error"))


def filter_flow_metrics(versions: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Keep only versions of flow metrics, which are additive across periods."""
    return versions.join(flow_tags(concept_map), "metric", "semi")


def fourth_quarters(versions: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Derive Q4 versions as annual minus nine-month values, since Q4 has no separate filing."""
    is_annual = col("period_grain") == "annual"
    return to_fourth_quarter_versions(
        _derive_unreported_quarters(
            versions, concept_map, is_annual, is_duration_in_range(NINE_MONTH_DAYS)
        )
    )


def to_fourth_quarter_versions(differences: DataFrame) -> DataFrame:
    """Assign surrogate keys and version numbers to annual minus nine-month differences."""
    quarters = differences.withColumns(
        {
            "version_id": surrogate_key("long_version_id", "short_version_id"),
            "period_grain": lit("quarter"),
            "derivation": lit("q4"),
        }
    )
    version_window = Window.partitionBy(*_QUARTER_END_KEY).orderBy(
        "valid_from", "version_id"
    )
    return quarters.withColumn(
        "version_number", row_number().over(version_window)
    ).select(
        "version_id",
        surrogate_key(*FACT_KEY_COLUMNS, "derivation").alias("fact_key"),
        "version_number",
        *FACT_VALUE_COLUMNS,
        col("long_version_id").alias("annual_version_id"),
        col("short_version_id").alias("nine_month_version_id"),
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        (col("version_number") > 1).alias("is_restatement"),
    )


def derive_interim_quarters(versions: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Derive Q2 and Q3 versions for quarters reported only as year-to-date totals."""
    is_long = is_duration_in_range(HALF_YEAR_DAYS) | is_duration_in_range(
        NINE_MONTH_DAYS
    )
    is_short = is_duration_in_range(
        (HALF_YEAR_DAYS[0] - QUARTER_DAYS[1], NINE_MONTH_DAYS[1] - QUARTER_DAYS[0])
    )
    is_q2 = (datediff("period_end", "year_start") + 1).between(*HALF_YEAR_DAYS)
    return _derive_unreported_quarters(versions, concept_map, is_long, is_short).select(
        "long_version_id",
        "short_version_id",
        "cik",
        "metric",
        when(is_q2, 2).otherwise(3).alias("fiscal_quarter"),
        "period_start",
        "period_end",
        "value",
        "valid_from",
        "valid_to",
    )


def compute_ttm(fundamentals: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Compute versioned trailing twelve-month sums. Each needs four quarters with no gaps."""
    quarters = filter_flow_metrics(
        exclude_scale_errors(fundamentals), concept_map
    ).filter(col("period_grain") == "quarter")
    quarters = materialize(
        quarters.select(
            "version_id", *FACT_KEY_COLUMNS, "value", "valid_from", "valid_to"
        )
    )
    is_next_quarter = _equi_join_condition("cik", "metric") & (
        date_add("left.period_end", 1) == col("right.period_start")
    )
    id_columns = [f"version_id_{position}" for position in (1, 2, 3, 4)]
    totals = quarters.withColumnRenamed("version_id", id_columns[0])
    for n_quarters in (1, 2, 3):
        columns = [
            *id_columns[:n_quarters],
            col("right.version_id").alias(id_columns[n_quarters]),
            "left.cik",
            "left.metric",
            "left.period_start",
            "right.period_end",
            (col("left.value") + col("right.value")).alias("value"),
        ]
        totals = join_overlapping(totals, quarters, is_next_quarter, columns)
    return totals


def compute_ratios(
    fundamentals: DataFrame, numerator: str, denominator: str
) -> DataFrame:
    """Compute the versioned ratio of two metrics for the same company and period."""
    usable_versions = exclude_scale_errors(fundamentals)
    metric = col("metric")
    return join_overlapping(
        usable_versions.filter(metric == numerator),
        usable_versions.filter(metric == denominator),
        _equi_join_condition("cik", "period_end")
        & equal_null("left.period_start", "right.period_start"),
        [
            col("left.version_id").alias("numerator_version_id"),
            col("right.version_id").alias("denominator_version_id"),
            "left.cik",
            "left.period_start",
            "left.period_end",
            try_divide("left.value", "right.value").alias("ratio"),
        ],
    )


def compute_quarter_differences(
    usable_versions: DataFrame,
    is_long: Column,
    is_short: Column,
    id_column: str = "version_id",
) -> DataFrame:
    """Subtract the values of periods that share a start date and end one quarter apart.

    Each row references its source versions in ``long_<id_column>`` and ``short_<id_column>``.
    """
    return join_overlapping(
        usable_versions.filter(is_long),
        usable_versions.filter(is_short),
        _equi_join_condition("cik", "metric", "period_start")
        & is_date_diff_in_range("right.period_end", "left.period_end", QUARTER_DAYS),
        [
            col(f"left.{id_column}").alias(f"long_{id_column}"),
            col(f"right.{id_column}").alias(f"short_{id_column}"),
            "left.ticker",
            "left.cik",
            "left.metric",
            col("left.period_start").alias("year_start"),
            date_add("right.period_end", 1).alias("period_start"),
            "left.period_end",
            (col("left.value") - col("right.value")).alias("value"),
        ],
    )


def _derive_unreported_quarters(
    versions: DataFrame, concept_map: DataFrame, is_long: Column, is_short: Column
) -> DataFrame:
    """Derive quarters never reported directly by differencing versions without scale errors.

    Version numbers replace the much larger IDs until after the last shuffle. That shuffle's key
    omits ``period_start`` so its partitioning can be reused to number the quarters' versions.
    """
    usable_versions = filter_flow_metrics(exclude_scale_errors(versions), concept_map)
    differences = compute_quarter_differences(
        usable_versions, is_long, is_short, "version_number"
    )
    repartitioned = differences.repartition(*_QUARTER_END_KEY).alias("left")
    reported = versions.filter(col("period_grain") == "quarter").alias("right")
    same_start = datediff("left.period_start", "right.period_start") == 0
    quarters = repartitioned.join(
        reported, _equi_join_condition(*_QUARTER_END_KEY) & same_start, "anti"
    )
    for side, end_expr in (
        ("long", "period_end"),
        ("short", "date_sub(period_start, 1)"),
    ):
        keyed = quarters.withColumn(
            "_key", surrogate_key("cik", "metric", "year_start", end_expr)
        )
        version_id = surrogate_key("_key", f"{side}_version_number")
        quarters = keyed.withColumn(f"{side}_version_id", version_id).drop("_key")
    return quarters


def _equi_join_condition(*columns: str) -> Column:
    return all_of(col(f"left.{name}") == col(f"right.{name}") for name in columns)
