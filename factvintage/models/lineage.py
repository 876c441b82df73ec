"""Model dependency graph, built directly from raw facts without storing intermediate tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from factvintage.functions.periods import YEAR_DAYS, is_duration_in_range
from factvintage.models import annual, derived, dimensions, screen, staging
from factvintage.models.fundamentals import (
    VERSION_COLUMNS,
    build_fundamentals,
    select_reported_fundamentals,
)
from factvintage.models.placement import (
    map_concepts_skew_aware,
    place,
    build_daily_reports_skew_aware,
    profile_registrants,
    build_versions_skew_aware,
)
from factvintage.models.versions import VERSION_ID_COLUMNS, with_version_ids
from factvintage.operators.joins import lookup_join
from factvintage.operators.skew import SkewSplit
from factvintage.session import materialize, set_aside
from factvintage.settings import DEFAULTS, Settings
from factvintage.sources.inputs import Inputs, TableSource

# Maximum number of tags or tickers to push down to the scan as an IN filter.
_SHORT_LIST = 2000


@dataclass(frozen=True)
class Lineage:
    """Query plans for the warehouse tables over one set of facts, accessed as ``lineage[name]``.

    Restrict a lineage to the metrics and periods a job needs to filter out other facts before
    the shuffle. The filter applies to the mapped facts and all downstream models.

    Attributes:
        facts: Valid raw facts keyed by company CIK, before deduplication.
        hot_ciks: Skewed CIKs that use the hot-key query plans.
        lists: Source of the ``concept_map`` and ``company_universe`` reference tables.
        work_rows: Estimated number of rows to sort; 0 leaves partition sizing to Spark.
        registrants: Mapping from each registrant to its company CIK.
        reused: A lineage to reuse, and the earliest period end per CIK that may differ from it
            (``first_changed``).
    """

    facts: DataFrame
    hot_ciks: Sequence[str]
    lists: TableSource
    settings: Settings = DEFAULTS
    metrics: Sequence[str] | None = None
    periods: Column | None = None
    grains: Sequence[str] | None = None
    filed_before: date | None = None
    narrow_early: bool = True
    work_rows: int = 0
    registrants: DataFrame | None = None
    reused: tuple[Lineage, DataFrame] | None = None

    @classmethod
    def of(
        cls,
        inputs: TableSource,
        settings: Settings = DEFAULTS,
        ticker: str | None = None,
    ) -> Lineage:
        """Create a lineage from raw facts, scanning three columns to profile company row counts.

        If ``ticker`` is given, filter the scan to it and any tickers that share a CIK with it.
        """
        raw = inputs["raw_facts"]
        registrants = materialize(
            staging.resolve_registrants(
                staging.count_registrants(raw), inputs["predecessor_ciks"]
            )
        )
        if ticker is not None:
            ticker_ciks = registrants.filter(col("ticker") == ticker).select("cik")
            related_tickers = (
                registrants.join(ticker_ciks, "cik", "semi")
                .select("ticker")
                .take(_SHORT_LIST + 1)
            )
            if len(related_tickers) <= _SHORT_LIST:
                raw = raw.filter(
                    col("ticker").isin([row.ticker for row in related_tickers])
                )
                return cls.keyed(raw, registrants, inputs, settings)
        return cls.keyed(raw, registrants, inputs, settings).sized_for(registrants)

    @classmethod
    def keyed(
        cls,
        raw: DataFrame,
        registrants: DataFrame,
        lists: TableSource,
        settings: Settings,
    ) -> Lineage:
        """Create a lineage from raw facts and already resolved, materialized registrants."""
        hot_ciks, lookup_bytes = profile_registrants(registrants)
        facts = staging.assign_company_cik(raw, registrants, lookup_bytes)
        return cls(facts, hot_ciks, lists, settings, registrants=registrants)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Lineage:
        """Create a lineage from a directory of input tables."""
        return cls.of(Inputs(spark, data_dir), settings)

    def sized_for(self, registrants: DataFrame) -> Lineage:
        """Size partitions from the registrants' total raw row count. Triggers a Spark job."""
        return replace(
            self, work_rows=registrants.agg(F.sum("raw_rows")).first()[0] or 0
        )

    def for_metrics(self, *metrics: str) -> Lineage:
        """Filter to the given metrics."""
        return replace(self, metrics=metrics)

    def for_periods(self, condition: Column) -> Lineage:
        """Filter by a condition on ``period_start`` and ``period_end``."""
        return replace(self, periods=condition)

    def for_flows(self) -> Lineage:
        """Filter to duration facts, excluding balances."""
        return self.for_periods(col("period_start").isNotNull())

    def for_years_and_balances(self) -> Lineage:
        """Filter to annual and instant facts."""
        period_filter = col("period_start").isNull() | is_duration_in_range(YEAR_DAYS)
        return replace(self, periods=period_filter, grains=("annual", "instant"))

    def with_companies(self) -> Lineage:
        """Defer filtering for plans that include the company dimension, which shuffles all facts.

        Filtering after that shuffle lets Spark reuse the exchange; filtering before it would
        require a second scan and a second shuffle.
        """
        return replace(self, narrow_early=False)

    def known_before(self, cutoff_date: date) -> Lineage:
        """Restrict the lineage to staged facts filed before ``cutoff_date``."""
        return replace(self, filed_before=cutoff_date)

    def reusing(self, baseline: Lineage, changed_periods: DataFrame) -> Lineage:
        """Reuse the unchanged ``reusable_versions`` from ``baseline``. Triggers a Spark job.

        A version depends only on the facts for its company and period end. ``changed_periods``
        holds the ``cik`` and ``period_end`` of every fact that differs between the lineages. Each
        company's versions are recomputed from its earliest changed period onward. Both lineages
        must use the same concept map and tolerances.
        """
        change_starts = changed_periods.groupBy("cik").agg(
            F.min("period_end").alias("first_changed")
        )
        return replace(self, reused=(baseline, materialize(change_starts)))

    def following(self, baseline: Lineage, new_facts: DataFrame) -> Lineage:
        """Build incrementally on a ``baseline`` that is missing only the raw ``new_facts``.

        If the new facts change a company's CIK, all periods are recomputed for both CIKs.
        """
        join_keys = list(staging.REGISTRANT_KEY)
        previous_ciks = baseline.registrants.select(*join_keys, col("cik").alias("was"))
        rekeyed = self.registrants.join(previous_ciks, join_keys).filter("cik != was")
        rekeyed_periods = rekeyed.selectExpr(
            "explode(array(cik, was))", f"DATE '{date.min}'"
        )
        updated_periods = staging.assign_company_cik(
            new_facts, self.registrants
        ).select("cik", "period_end")
        return self.reusing(baseline, updated_periods.union(rekeyed_periods))

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def concept_map(self) -> DataFrame:
        """The concept map for the selected metrics, with a broadcast hint if it is small."""
        return self._tag_map if self._mapped_tags is None else broadcast(self._tag_map)

    @cached_property
    def staged_facts(self) -> DataFrame:
        """Deduplicated facts, including those with unmapped concepts."""
        return self._place(self.facts).apply(staging.stage).union()

    @cached_property
    def reports(self) -> SkewSplit:
        """Mapped facts, partitioned and split by skew, for jobs that read a fact's full history."""
        facts = self.facts
        if self.narrow_early and self._mapped_tags is not None:
            facts = facts.filter(col("concept").isin(self._mapped_tags))
        if self.narrow_early and self.periods is not None:
            facts = facts.filter(self.periods)
        mapped = map_concepts_skew_aware(self._place(facts), self.concept_map)
        if self.grains is None:
            return mapped
        return mapped.apply(
            lambda rows: rows.filter(col("period_grain").isin(*self.grains))
        )

    @cached_property
    def mapped_facts(self) -> DataFrame:
        """One row per fact and filing."""
        return self.reports.union()

    @cached_property
    def daily_reports(self) -> DataFrame:
        """One row per fact and filing date."""
        return build_daily_reports_skew_aware(self.reports, self.settings).union()

    @cached_property
    def fact_versions(self) -> DataFrame:
        """One row per fact and version."""
        return build_versions_skew_aware(self.reports, self.settings).union()

    @cached_property
    def reusable_versions(self) -> DataFrame:
        """The core version columns, eagerly materialized for plans that read them repeatedly."""
        if self.reused is not None:
            baseline, change_starts = self.reused
            changed_lineage = replace(
                self,
                facts=_filter_periods(self.facts, change_starts, changed=True),
                reused=None,
            )
            unchanged_versions = _filter_periods(
                baseline.reusable_versions, change_starts, changed=False
            )
            return unchanged_versions.unionByName(changed_lineage.reusable_versions)
        versions = set_aside(
            self.fact_versions.selectExpr(*VERSION_COLUMNS).drop(*VERSION_ID_COLUMNS)
        )
        return with_version_ids(versions).selectExpr(*VERSION_COLUMNS)

    @cached_property
    def q4_derived_versions(self) -> DataFrame:
        """Derived versions for the fourth quarters that companies do not report."""
        return derived.fourth_quarters(self.reusable_versions, self.concept_map)

    @cached_property
    def fundamentals(self) -> DataFrame:
        """The central fact table."""
        return build_fundamentals(self.reusable_versions, self.q4_derived_versions)

    @cached_property
    def years_and_balances(self) -> DataFrame:
        """The annual and instant rows of the fact table, which need no derivation."""
        return select_reported_fundamentals(self.for_years_and_balances().fact_versions)

    @cached_property
    def names_used(self) -> DataFrame:
        """The entity names used in filings, per ticker and CIK."""
        if self.narrow_early and self.filed_before is None:
            return dimensions.names_used_before_dedup(self.facts)
        return dimensions.names_used(self.staged_facts)

    @cached_property
    def dim_company(self) -> DataFrame:
        """The company dimension."""
        return dimensions.build_company_dimension(
            self.names_used, self.lists["company_universe"]
        )

    @cached_property
    def value_spans(self) -> DataFrame:
        """The month-end validity interval of each year-end value."""
        return annual.value_spans(self.years_and_balances, self.settings)

    @cached_property
    def year_spans(self) -> DataFrame:
        """The month-end validity interval of each fiscal year snapshot."""
        return annual.year_spans(self.value_spans)

    @cached_property
    def screen_spans(self) -> DataFrame:
        """The month-end validity interval of each company score."""
        return screen.screen_spans(self.year_spans, self.work_rows)

    @cached_property
    def monthly_scores(self) -> DataFrame:
        """The screen with all its intermediate columns, but without names and sectors."""
        return screen.monthly_scores(self.screen_spans, self.settings)

    @cached_property
    def named_spans(self) -> DataFrame:
        """The score intervals enriched with company name and sector."""
        shared_lineage = self.with_companies()
        return screen.with_company(
            shared_lineage.screen_spans, shared_lineage.dim_company
        )

    @cached_property
    def screening_monthly(self) -> DataFrame:
        """The monthly screen."""
        return screen.build_monthly_screen(self.named_spans, self.settings)

    @cached_property
    def screen_of_reusable_versions(self) -> DataFrame:
        """The monthly screen for jobs that already need all versions. Avoids remapping facts."""
        year_spans = annual.build_year_spans_from_stored(
            select_reported_fundamentals(self.reusable_versions), self.settings
        )
        score_spans = screen.screen_spans(year_spans, self.work_rows)
        return screen.build_monthly_screen(
            screen.with_company(score_spans, self.dim_company), self.settings
        )

    @cached_property
    def _tag_map(self) -> DataFrame:
        concept_map = self.lists["concept_map"]
        return (
            concept_map
            if self.metrics is None
            else concept_map.filter(col("metric").isin(*self.metrics))
        )

    @cached_property
    def _mapped_tags(self) -> list[str] | None:
        """The mapped tags, or None if there are too many to push down as a scan filter."""
        rows = self._tag_map.select("source_concept").take(_SHORT_LIST + 1)
        return [tag for (tag,) in rows] if len(rows) <= _SHORT_LIST else None

    def _place(self, facts: DataFrame) -> SkewSplit:
        partitioned = place(facts, self.hot_ciks, self.work_rows)
        if self.filed_before is None:
            return partitioned
        is_before_cutoff = col("filed_date") < self.filed_before
        return partitioned.apply(
            lambda rows: staging.deduplicate_facts(rows).filter(is_before_cutoff)
        )


def _filter_periods(
    rows: DataFrame, change_starts: DataFrame, changed: bool
) -> DataFrame:
    """Keep rows with ``period_end >= first_changed`` per CIK if ``changed``, else all others."""
    is_changed = coalesce(col("period_end") >= col("first_changed"), lit(False))
    salt_columns = [
        name for name in ("period_end", "accession_number") if name in rows.columns
    ]
    joined = lookup_join(rows, change_starts, ["cik"], salt_columns)
    return joined.filter(is_changed if changed else ~is_changed).selectExpr(
        *rows.columns
    )
