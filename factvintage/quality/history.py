"""Validate and repair version histories.

A history has a ``fact_key``, ``version_number``, ``value``, ``is_current``, a validity window
and a unique ID column. A corrupt history can be arbitrarily skewed towards one fact, so checks
that process a fact's rows in order take a ``SkewSplit``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from factvintage.functions.logic import all_of, any_of, first_matching_label
from factvintage.functions.numbers import exceeds_tolerance, is_finite
from factvintage.functions.validity import ends_after, is_empty_window
from factvintage.operators.sequences import with_neighbours
from factvintage.operators.skew import SkewSplit, repartition_by_workload
from factvintage.operators.suspects import GROUP_HASH, group_hash, suspect_rows
from factvintage.operators.versioning import build_version_history
from factvintage.quality.rules import RowRule, Rule, TableRule

FACT_KEY = ("fact_key",)

_VIOLATION_FLAGS = ("misnumbered", "empty_window", "broken_link")


def facts_without_one_current(history: DataFrame) -> DataFrame:
    """Return facts with zero or multiple current versions, and their ``current_versions`` count."""
    counts_df = history.groupBy(*FACT_KEY).agg(
        count_if("is_current").alias("current_versions")
    )
    return counts_df.filter(col("current_versions") != 1)


def find_timeline_violations(history: SkewSplit, row_id: str) -> DataFrame:
    """Return versions that are misnumbered, empty, or not contiguous with the next version."""
    return _flag_timeline_violations(history, row_id).filter(
        any_of(map(col, _VIOLATION_FLAGS))
    )


def possibly_broken(history: DataFrame) -> DataFrame:
    """Prefilter an unskewed history to a superset of the facts violating ``build_timeline_rules``.

    Facts are checked by key hash. The full key is shuffled only for versions whose number or
    current flag implies other versions exist, which is enough to detect hash collisions.
    """
    version_number, is_current, key = map(
        col, ("version_number", "is_current", *FACT_KEY)
    )
    projected_df = history.select(
        group_hash(FACT_KEY),
        when((version_number != 1) | ~is_current, key).alias("shared_key"),
        *(version_number, is_current, "valid_from", "valid_to"),
    )
    hash_window = Window.partitionBy(GROUP_HASH).orderBy("valid_from")
    next_start = lead("valid_from").over(hash_window)
    invariants = [
        version_number == row_number().over(hash_window),
        (version_number == 1)
        | (col("shared_key") == lag("shared_key").over(hash_window)),
        isnotnull("valid_from") & ~is_empty_window(),
        next_start.eqNullSafe(col("valid_to")),
        is_current == next_start.isNull(),
    ]
    partitioned_df = repartition_by_workload(
        projected_df, [GROUP_HASH], history.count()
    )
    flagged_df = partitioned_df.withColumn("is_sound", all_of(invariants))
    return suspect_rows(history, FACT_KEY, flagged_df.filter("is_sound IS NOT TRUE"))


def possibly_ambiguous(history: DataFrame) -> DataFrame:
    """Prefilter an unskewed history to a superset of the facts ``find_ambiguous_windows`` reports.

    Facts with colliding hashes are grouped together, which can add overlaps but never hide one.
    """
    projected_df = history.select(group_hash(FACT_KEY), "valid_from", "valid_to")
    hash_window = Window.partitionBy(GROUP_HASH).orderBy(asc_nulls_last("valid_from"))
    next_start = lead("valid_from").over(hash_window)
    is_ambiguous = is_empty_window() | (next_start.isNotNull() & ends_after(next_start))
    partitioned_df = repartition_by_workload(
        projected_df, [GROUP_HASH], history.count()
    )
    return suspect_rows(
        history,
        FACT_KEY,
        partitioned_df.withColumn("is_odd", is_ambiguous).filter("is_odd"),
    )


def build_timeline_rules(
    row_id: str, small_facts: bool, mostly_valid: bool = False
) -> list[Rule]:
    """Build rules requiring ``one_current`` version and ``contiguous`` windows for each fact.

    If every fact is known to have few versions (``small_facts``), both rules share one shuffle.
    Otherwise skew is measured first, so no hot key is processed in a single task. If both
    ``small_facts`` and ``mostly_valid`` are set, only ``possibly_broken`` facts are shuffled with
    their IDs.
    """

    def find_violations_skew_aware(history: DataFrame) -> DataFrame:
        return find_timeline_violations(SkewSplit.measure(history, FACT_KEY), row_id)

    def build_timeline_view(history: DataFrame) -> DataFrame:
        current_count = count_if("is_current").over(Window.partitionBy(*FACT_KEY))
        candidates_df = possibly_broken(history) if mostly_valid else history
        flagged_df = _flag_timeline_violations(
            SkewSplit(candidates_df), row_id, "is_current"
        )
        return flagged_df.withColumn("current_versions", current_count)

    if not small_facts:
        return [
            TableRule("one_current", facts_without_one_current),
            TableRule("contiguous", find_violations_skew_aware),
        ]
    is_first = col("expected_version") == 1
    return [
        RowRule(
            "one_current",
            is_first & (col("current_versions") != 1),
            view=build_timeline_view,
        ),
        RowRule(
            "contiguous", any_of(map(col, _VIOLATION_FLAGS)), view=build_timeline_view
        ),
    ]


def find_ambiguous_windows(history: SkewSplit, row_id: str) -> DataFrame:
    """Return versions whose validity window is empty or overlaps the next. Gaps are allowed."""
    next_start = col("next_valid_from")
    problem = first_matching_label(
        {
            "empty": is_empty_window(),
            "overlap": next_start.isNotNull() & ends_after(next_start),
        }
    )
    return (
        _with_timeline_neighbours(history, row_id)
        .select(
            row_id,
            *FACT_KEY,
            "valid_from",
            "valid_to",
            next_start,
            problem.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def is_within_tolerance(previous: Column, tolerance: float) -> Column:
    """Check that ``value`` is within the tolerance of ``previous`` and that both are finite."""
    value = col("value")
    return (
        is_finite(value)
        & is_finite(previous)
        & ~exceeds_tolerance(value, previous, tolerance)
    )


def find_redundant_versions(
    history: SkewSplit, row_id: str, tolerance: float
) -> DataFrame:
    """Return versions whose value is within the tolerance of the previous one by version number."""
    order_by = [asc_nulls_last("version_number"), row_id]
    return (
        with_neighbours(history, FACT_KEY, order_by, "value")
        .filter(is_within_tolerance(col("previous_value"), tolerance))
        .select(row_id, *FACT_KEY, "version_number", "value", "previous_value")
    )


def repair_history(
    history: DataFrame, row_id: str, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Rebuild contiguous validity windows from start dates and values.

    Rows with the same fact and start date are deduplicated by keeping the highest ``row_id``.
    Returns the repaired history and the rows that lack a start date or a finite value.
    """
    is_usable = col("valid_from").isNotNull() & is_finite(col("value"))
    reports_df = history.filter(is_usable).select(
        *FACT_KEY, row_id, "value", col("valid_from").alias("day")
    )
    versions_df = build_version_history(
        reports_df, FACT_KEY, "day", [desc(row_id)], tolerance, delay_days=0
    )
    repaired_df = versions_df.select(
        *FACT_KEY,
        "version_number",
        row_id,
        "value",
        "valid_from",
        "valid_to",
        "is_current",
    )
    return repaired_df, history.filter(~is_usable)


def _flag_timeline_violations(
    history: SkewSplit, row_id: str, *extra_columns: str
) -> DataFrame:
    """Return each row's expected version number and a flag for each type of timeline violation."""
    next_start = col("next_valid_from")
    return _with_timeline_neighbours(history, row_id).select(
        row_id,
        *FACT_KEY,
        col("position").cast("int").alias("expected_version"),
        next_start,
        coalesce(col("version_number") != col("position"), lit(False)).alias(
            "misnumbered"
        ),
        is_empty_window().alias("empty_window"),
        (next_start.isNotNull() & ~next_start.eqNullSafe(col("valid_to"))).alias(
            "broken_link"
        ),
        *extra_columns,
    )


def _with_timeline_neighbours(history: SkewSplit, row_id: str) -> DataFrame:
    order_by = [asc_nulls_last("valid_from"), row_id]
    return with_neighbours(history, FACT_KEY, order_by, "valid_from")
