"""Where the facts are when the models run on them.

Every step from staging to a fiscal year's spans groups by at least the company and the period
end. The rows of ordinary companies are therefore shuffled once, on those two, and all steps run
in place. The rows of hot companies are left spread out: each step then reduces them on the map
side and shuffles on its own full key, until one report per fact and day is left.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from factvintage.models import mapping, staging, versions
from factvintage.operators.skew import SkewSplit, repartition_by_workload, measure_skew
from factvintage.settings import Settings


def profile_registrants(registrants: DataFrame) -> tuple[list[str], int]:
    """The hot ciks, and the bytes of the lookup that keys facts to companies, from one job.

    A cik is hot if it has more rows for a single period end than one task should take.
    """
    lookup = staging.cik_lookup_row_bytes(registrants)
    hot, sums = measure_skew(
        registrants, col("cik"), "raw_rows", "peak_rows", lookup=lookup
    )
    return hot, sums["lookup"]


def place(facts: DataFrame, hot_ciks: Sequence[str], work_rows: int = 0) -> SkewSplit:
    """Bring together the rows of each ordinary company and period end; set hot companies apart."""
    split = SkewSplit.of(facts, col("cik"), hot_ciks)
    return SkewSplit(
        repartition_by_workload(split.ordinary, ("cik", "period_end"), work_rows),
        split.hot,
    )


def map_concepts_skew_aware(facts: SkewSplit, concept_map: DataFrame) -> SkewSplit:
    """Map both parts of the facts, each by the plan that suits it."""
    return facts.apply(
        lambda rows: mapping.map_concepts(rows, concept_map),
        lambda rows: mapping.map_hot_concepts(rows, concept_map),
    )


def build_daily_reports_skew_aware(mapped: SkewSplit, settings: Settings) -> SkewSplit:
    """Cut both parts of the mapped facts to daily reports."""
    return mapped.apply(
        lambda rows: versions.build_daily_reports(rows, settings),
        lambda rows: versions.build_daily_reports(
            versions.keep_latest_per_day(rows), settings
        ),
    )


def build_versions_skew_aware(mapped: SkewSplit, settings: Settings) -> SkewSplit:
    """Version both parts of the mapped facts."""
    daily = build_daily_reports_skew_aware(mapped, settings)
    return daily.apply(lambda rows: versions.build_versions(rows, settings))
