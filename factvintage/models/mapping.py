"""Map the XBRL tags that companies report to standard metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, equal_null, expr, lag

from factvintage.functions.identifiers import is_annual_report, surrogate_key
from factvintage.functions.logic import any_of, first_matching_label
from factvintage.functions.periods import QUARTER_DAYS, YEAR_DAYS, is_duration_in_range
from factvintage.models import staging
from factvintage.operators.selection import keep_first
from factvintage.operators.skew import flag_groups

# A fact is one company's metric for one period. It can appear in multiple filings.
FACT_KEY_COLUMNS = ("cik", "metric", "period_start", "period_end")

_TAG_PREFERENCE = ("concept_priority", "concept", "unit")


def filter_flow_tags(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Keep facts whose tag and unit are mapped, adding ``metric`` and ``concept_priority``."""
    tag_lookup = concept_map.selectExpr(
        "source_concept",
        "unit AS source_unit",
        "metric",
        "priority AS concept_priority",
    )
    join_condition = expr("concept = source_concept AND unit = source_unit")
    return facts.join(tag_lookup, join_condition).drop("source_concept", "source_unit")


def flow_tags(concept_map: DataFrame) -> DataFrame:
    """Filter the concept map to USD duration tags, the only ones additive across periods."""
    return concept_map.filter(
        (col("unit") == "USD") & (col("balance_type") == "duration")
    )


def map_concepts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return one row per fact and filing from the top-priority tag, adding ``period_grain``.

    The input may contain duplicates: a single sort per fact handles both deduplication and tag
    selection. All rows of a fact go to one task; use ``map_hot_concepts`` for skewed keys.
    """
    fact_window = Window.partitionBy(*FACT_KEY_COLUMNS)
    priority_window = fact_window.orderBy(
        "accession_number", *_TAG_PREFERENCE, *staging.dedup_order()
    )

    def differs_from_previous(*columns: str) -> Column:
        return any_of(
            ~equal_null(name, lag(name).over(priority_window)) for name in columns
        )

    boundary_flags = {
        "opens_filing": differs_from_previous("accession_number"),
        "opens_tag": differs_from_previous("concept", "unit"),
    }
    staged = (
        filter_flow_tags(facts, concept_map)
        .withColumns(boundary_flags)
        .filter("opens_filing OR opens_tag")
    )
    flagged = staged.withColumn(
        "in_10k", bool_or(is_annual_report(col("form"))).over(fact_window)
    )
    return _select_mapped_columns(flagged.filter("opens_filing"))


def map_hot_concepts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return the same rows as ``map_concepts`` for skewed facts with many reports or duplicates."""
    staged = filter_flow_tags(staging.deduplicate_facts(facts), concept_map)
    flagged = flag_groups(
        staged,
        FACT_KEY_COLUMNS,
        "in_10k",
        is_annual_report(col("form")),
        spread_by=["accession_number"],
    )
    return _select_mapped_columns(
        keep_first(flagged, [*FACT_KEY_COLUMNS, "accession_number"], _TAG_PREFERENCE)
    )


def _select_mapped_columns(deduplicated: DataFrame) -> DataFrame:
    classified = deduplicated.withColumn("period_grain", _period_grain(col("in_10k")))
    return staging.select_staged_columns(
        classified, "metric", "concept_priority", "period_grain"
    ).select(
        surrogate_key(*FACT_KEY_COLUMNS, "accession_number").alias("metric_fact_id"),
        surrogate_key(*FACT_KEY_COLUMNS).alias("fact_key"),
        "*",
    )


def _period_grain(in_annual_report: Column) -> Column:
    """Classify a period by its duration.

    A twelve-month period is annual only if a 10-K reports it; 10-Qs show trailing twelve months.
    """
    return first_matching_label(
        {
            "instant": col("period_start").isNull(),
            "quarter": is_duration_in_range(QUARTER_DAYS),
            "annual": is_duration_in_range(YEAR_DAYS) & in_annual_report,
            "trailing_twelve_months": is_duration_in_range(YEAR_DAYS),
        },
        "year_to_date",
    )
