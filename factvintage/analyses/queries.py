"""Analysis entry points that run directly on a directory of input tables, without a warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factvintage.analyses import (
    backtests,
    coverage,
    entities,
    equivalence,
    events,
    fallbacks,
    lookups,
    rereports,
    restatements,
    tags,
)
from factvintage.analyses.named import find_analysis, run_analysis
from factvintage.functions.periods import YEAR_DAYS, is_duration_in_range
from factvintage.models import screen
from factvintage.models.dimensions import build_date_dimension
from factvintage.models.lineage import Lineage
from factvintage.settings import DEFAULTS, Settings
from factvintage.sources.inputs import Inputs

EVENT_TOLERANCE = 0.1


def run_named_analysis(
    spark: SparkSession,
    data_dir: str,
    name: str = "largest_restatements",
    rows: int = 20,
    **parameters: object,
) -> DataFrame:
    """Return the first rows of a named analysis; by default, the 20 largest restatements."""
    find_analysis(name)
    return run_analysis(name, Lineage.read(spark, data_dir), rows, **parameters)


def as_of_lookup(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = lookups.DEFAULT_AS_OF_DATE,
    ticker: str | None = None,
) -> DataFrame:
    """Return the annual values that were publicly available as of the given date."""
    annual_lineage = Lineage.of(Inputs(spark, data_dir), ticker=ticker).for_periods(
        is_duration_in_range(YEAR_DAYS)
    )
    return run_analysis(
        "as_of_lookup", annual_lineage, as_of_date=as_of_date, ticker=ticker
    )


def bulk_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup request to the value that was public on its as-of date."""
    inputs = Inputs(spark, data_dir)
    requests_df = inputs["lookup_requests"]
    lineage = Lineage.of(inputs)
    return lookups.lookup_as_of(requests_df, lineage.fundamentals, lineage.work_rows)


def daily_known_values(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = ("revenue", "net_income", "total_assets"),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily snapshots of each company's latest known values for the given metrics."""
    lineage = Lineage.read(spark, data_dir, settings).for_metrics(*metrics)
    return lookups.build_daily_snapshots(lineage.years_and_balances, metrics, settings)


def knowledge_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: date = date(2019, 6, 30),
    later: date = lookups.DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """List the facts that became known or were revised between two dates."""
    return lookups.get_changes_between(
        Lineage.read(spark, data_dir).fact_versions, earlier, later
    )


def knowledge_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the fact changes that became known each day, to help choose rebalance dates."""
    versions_df = Lineage.read(spark, data_dir, settings).fact_versions
    return lookups.count_daily_changes(
        versions_df, build_date_dimension(spark, settings)
    )


def retroactive_knowledge_audit(
    spark: SparkSession, data_dir: str, as_of_date: date = lookups.DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Compare an as-of read with a warehouse built from only the filings known on that date."""
    lineage = Lineage.read(spark, data_dir)
    later_facts_df = lineage.facts.filter(lineage.facts["filed_date"] >= as_of_date)
    replayed_df = (
        lineage.known_before(as_of_date).reusing(lineage, later_facts_df).fundamentals
    )
    return lookups.find_retroactive_changes(
        lineage.fundamentals, replayed_df, as_of_date
    )


def largest_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every report that changed a value, in descending order of relative change."""
    return run_analysis("largest_restatements", Lineage.read(spark, data_dir))


def restatement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first, unchanged and changed reports."""
    return run_analysis("restatement_summary", Lineage.read(spark, data_dir))


def restatements_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed values and affected companies per metric."""
    return run_analysis("restatements_by_metric", Lineage.read(spark, data_dir))


def rereport_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count reports by class: first reports, repeats, noise, artifacts and genuine revisions."""
    return rereports.count_report_classes(
        Lineage.read(spark, data_dir, settings).reports, settings
    )


def tolerance_sensitivity(
    spark: SparkSession,
    data_dir: str,
    tolerances_ppm: Sequence[int] = (0, 10, 100, 1000, 10000),
) -> DataFrame:
    """Measure how the number of restatements depends on the tolerance."""
    daily_reports_df = Lineage.read(spark, data_dir).daily_reports
    return rereports.count_versions_by_tolerance(daily_reports_df, tolerances_ppm)


def filing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new, confirmed and restated facts in each filing."""
    return rereports.summarize_filing_impact(
        Lineage.read(spark, data_dir).daily_reports
    )


def version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts for the version history, per metric and in total."""
    return run_analysis("version_summary", Lineage.read(spark, data_dir))


def concept_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and magnitude of restatements that involve a tag switch."""
    return run_analysis("concept_switches", Lineage.read(spark, data_dir))


def approx_revision_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of restatement size and lag."""
    return restatements.estimate_revision_quantiles(
        Lineage.read(spark, data_dir).fact_versions
    )


def restatement_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25
) -> DataFrame:
    """Return a deterministic stratified sample of restatements for manual review."""
    return restatements.sample_restatements(
        Lineage.read(spark, data_dir).fact_versions, per_stratum
    )


def split_restatement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which share count restatements are explained by stock splits."""
    inputs = Inputs(spark, data_dir)
    shares_lineage = Lineage.of(inputs).for_metrics(restatements.SHARE_COUNT_METRIC)
    return restatements.classify_split_restatements(
        shares_lineage.fact_versions, inputs["stock_splits"]
    )


def coverage_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which metrics are missing from each company's latest fiscal year."""
    lineage = Lineage.read(spark, data_dir).with_companies()
    tables = {
        "fundamentals": lineage.years_and_balances,
        "dim_company": lineage.dim_company,
    }
    return run_analysis("coverage_by_company", tables)


def commercial_paper_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether companies include commercial paper in borrowings or report it separately."""
    debt_lineage = Lineage.read(spark, data_dir).for_metrics(
        *coverage.SHORT_TERM_DEBT_METRICS
    )
    return run_analysis(
        "commercial_paper_check", {"fundamentals": debt_lineage.years_and_balances}
    )


def fiscal_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent fiscal calendars, and trailing years that resemble fiscal years."""
    return coverage.audit_fiscal_calendars(Lineage.read(spark, data_dir).mapped_facts)


def suspect_current_scale(
    spark: SparkSession, data_dir: str, factor: float = 300.0
) -> DataFrame:
    """Find likely scale errors that no later filing has corrected yet."""
    return coverage.find_scale_outliers(
        Lineage.read(spark, data_dir).fact_versions, factor
    )


def quarter_sum_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each fiscal year's four quarters sum to its annual value."""
    lineage = Lineage.read(spark, data_dir, settings).for_flows()
    return coverage.reconcile_quarter_sums(
        lineage.fundamentals, lineage.concept_map, settings.tolerance
    )


def fallback_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the screen's primary and fallback values wherever a filing reports both."""
    lineage = Lineage.read(spark, data_dir, settings).for_metrics(*fallbacks.METRICS)
    return fallbacks.reconcile_sources(lineage.mapped_facts, settings.tolerance)


def score_change_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the inputs that caused a score to change without a new annual report."""
    value_spans = Lineage.read(spark, data_dir, settings).value_spans
    return backtests.get_score_change_inputs(value_spans, settings.calendar_end)


def lookahead_bias(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each month's point-in-time score with the score based on the latest values."""
    fundamentals_df = Lineage.read(spark, data_dir, settings).years_and_balances
    return backtests.compute_lookahead_bias(fundamentals_df, settings)


def sector_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each company within its sector at every month-end."""
    inputs = Inputs(spark, data_dir)
    spans_df = Lineage.of(inputs, settings).screen_spans
    spans_with_sector_df = screen.with_sector(spans_df, inputs["company_universe"])
    return backtests.rank_within_sector(
        screen.monthly_scores(spans_with_sector_df, settings)
    )


def monthly_rebalance(
    spark: SparkSession,
    data_dir: str,
    picks: int = 20,
    max_age_days: int = 550,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the entries, holds and exits of a portfolio of each month's top-scoring companies."""
    monthly_scores_df = Lineage.read(spark, data_dir, settings).monthly_scores
    return backtests.rebalance_portfolio(
        monthly_scores_df, picks, max_age_days, settings.calendar_end
    )


def approx_ratio_breakpoints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each month's quintile breakpoints of the screening ratios."""
    return backtests.estimate_ratio_breakpoints(
        Lineage.read(spark, data_dir, settings).monthly_scores
    )


def approx_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many companies and filings use each tag."""
    inputs = Inputs(spark, data_dir)
    return tags.estimate_tag_usage(inputs["raw_facts"], inputs["concept_map"])


def mapping_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the facts and restatements that each draft concept map would add or remove."""
    inputs = Inputs(spark, data_dir)
    return tags.compute_draft_map_impact(
        Lineage.of(inputs), inputs["concept_map_drafts"]
    )


def tag_pair_agreement(
    spark: SparkSession, data_dir: str, tolerance: float = DEFAULTS.tolerance
) -> DataFrame:
    """Count how often two tags agree when one filing reports both."""
    inputs = Inputs(spark, data_dir)
    staged_df = Lineage.of(inputs).staged_facts
    return equivalence.compute_pair_agreement(
        staged_df, inputs["concept_map"], tolerance
    )


def tag_clusters(
    spark: SparkSession, data_dir: str, min_comparisons: int = 20, min_percent: int = 90
) -> DataFrame:
    """Cluster equivalent tags and suggest metrics for the unmapped ones."""
    agreement_df = tag_pair_agreement(spark, data_dir)
    inputs = Inputs(spark, data_dir)
    return equivalence.cluster_equivalent_tags(
        agreement_df, inputs["concept_map"], min_comparisons, min_percent
    )


def successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each predecessor through all reorganizations to its current registrant."""
    inputs = Inputs(spark, data_dir)
    return entities.resolve_final_successors(
        inputs["predecessor_ciks"], inputs["ticker_directory"]
    )


def entity_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group share classes and predecessor companies to avoid double counting."""
    inputs = Inputs(spark, data_dir)
    return entities.group_related_tickers(
        inputs["raw_facts"], inputs["predecessor_ciks"], inputs["ticker_directory"]
    )


def event_value_versions(
    spark: SparkSession, data_dir: str, tolerance: float = EVENT_TOLERANCE
) -> DataFrame:
    """Build the version history of event values per user and event type."""
    return events.build_value_versions(Inputs(spark, data_dir)["events"], tolerance)


def event_as_of_join(
    spark: SparkSession, data_dir: str, tolerance: float = EVENT_TOLERANCE
) -> DataFrame:
    """Join each event to the value of its series that was known before the event date."""
    events_df = Inputs(spark, data_dir)["events"]
    return events.join_versions_as_of(
        events_df, events.build_value_versions(events_df, tolerance)
    )
