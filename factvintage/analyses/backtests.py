"""Backtest analyses of the monthly screen: rebalancing, ranks, score changes and look-ahead bias."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from factvintage.functions.logic import first_matching_label
from factvintage.functions.periods import (
    YEAR_DAYS,
    is_date_diff_in_range,
    shift_month_end,
)
from factvintage.functions.validity import is_valid_on
from factvintage.models import annual, screen
from factvintage.models.mapping import FACT_KEY_COLUMNS
from factvintage.operators.distributions import (
    estimate_quantiles,
    compute_medians,
    cumulative_share,
    compute_value_distribution,
)
from factvintage.operators.intervals import explode_month_ends, join_overlapping
from factvintage.operators.joins import lookup_join
from factvintage.operators.selection import keep_top
from factvintage.session import materialize
from factvintage.settings import Settings

# A score depends on the latest fiscal year and the two before it.
_INPUT_AGE_DAYS = (0, 2 * YEAR_DAYS[1])


def get_score_change_inputs(value_spans: DataFrame, calendar_end: date) -> DataFrame:
    """Return the inputs that changed with each score change within a fiscal year.

    Only validity spans are compared; a company has at most one per fact per month.
    """
    values = materialize(value_spans.drop("version_id"))
    company_window = Window.partitionBy("cik").orderBy("valid_from")
    score_deltas = screen.screen_spans(annual.year_spans(values)).select(
        "cik",
        "fiscal_year_end",
        col("valid_from").alias("as_of_date"),
        shift_month_end(lag("valid_to").over(company_window), -1).alias("month_before"),
        (col("f_score") - lag("f_score").over(company_window)).alias("f_score_change"),
        (col("fiscal_year_end") == lag("fiscal_year_end").over(company_window)).alias(
            "same_year"
        ),
    )
    previous_date = col("month_before")
    change_date = col("as_of_date")
    changes = score_deltas.filter(
        col("same_year") & (col("f_score_change") != 0) & (change_date <= calendar_end)
    )
    inputs = (
        changes.join(
            values.withColumnRenamed("fiscal_year_end", "input_year_end"), "cik"
        )
        .filter(
            is_date_diff_in_range("input_year_end", "fiscal_year_end", _INPUT_AGE_DAYS)
        )
        .filter(is_valid_on(previous_date) | is_valid_on(change_date))
    )
    group_keys = ["cik", "as_of_date", "metric", "input_year_end"]
    compared = inputs.groupBy(*group_keys, "f_score_change").agg(
        F.max(when(is_valid_on(previous_date), col("value"))).alias("old_value"),
        F.max(when(is_valid_on(change_date), col("value"))).alias("new_value"),
    )
    old, new = col("old_value"), col("new_value")
    cause = first_matching_label(
        {"added": old.isNull(), "withdrawn": new.isNull()}, "restated"
    )
    return compared.filter(~old.eqNullSafe(new)).select(
        *group_keys, old, new, cause.alias("cause"), "f_score_change"
    )


def compute_lookahead_bias(
    years_and_balances: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each month's point-in-time score with the score based on every fact's final value."""
    input_columns = (
        *FACT_KEY_COLUMNS,
        "ticker",
        "period_grain",
        "value",
        "valid_from",
        "valid_to",
        "is_scale_error",
    )
    final_value = (
        max_by("value", "valid_from")
        .over(Window.partitionBy(*FACT_KEY_COLUMNS))
        .alias("final")
    )
    point_in_time = materialize(
        years_and_balances.select("version_id", *input_columns, final_value)
    )
    hindsight = point_in_time.withColumns(
        {"value": col("final"), "is_scale_error": lit(False)}
    )

    def compute_scores(fundamentals: DataFrame) -> DataFrame:
        return screen.screen_spans(
            annual.year_spans(annual.value_spans(fundamentals, settings))
        )

    scores = {
        "f_score": col("left.f_score"),
        "f_score_signals_available": col("left.f_score_signals_available"),
        "hindsight_f_score": col("right.f_score"),
        "hindsight_signals_available": col("right.f_score_signals_available"),
        "score_bias": col("right.f_score") - col("left.f_score"),
    }
    spans = join_overlapping(
        compute_scores(point_in_time),
        compute_scores(hindsight),
        col("left.cik") == col("right.cik"),
        ["left.cik", *(score.alias(name) for name, score in scores.items())],
    )
    return explode_month_ends(spans, settings.calendar_end).select(
        "cik", "as_of_date", *scores
    )


def rank_within_sector(monthly_screen: DataFrame) -> DataFrame:
    """Return each company's in-sector score rank, accruals percentile and sector median margin."""
    sector_keys = ["as_of_date", "sector"]
    company_columns = ["cik", "as_of_date", "ticker", "sector", "f_score"]
    scores = materialize(
        monthly_screen.select(*company_columns, "accruals_ratio", "gross_margin")
    )

    def compute_distribution(column: str) -> DataFrame:
        return compute_value_distribution(
            scores.withColumnRenamed(column, "value"), sector_keys
        )

    # There are only ten possible scores, so these windows run over ten counts, not every company.
    sector_window = Window.partitionBy(*sector_keys)
    tie_count = count("*")
    ranks = scores.groupBy(*sector_keys, "f_score").agg(
        F.sum(tie_count).over(sector_window).alias("peers"),
        (
            F.sum(tie_count).over(sector_window.orderBy(desc("f_score")))
            - tie_count
            + 1
        ).alias("score_rank"),
    )
    percentiles = compute_distribution("accruals_ratio").select(
        *sector_keys,
        col("value").alias("accruals_ratio"),
        cumulative_share().alias("accruals_percentile")
    )
    median_margin = col("median").alias("median_gross_margin")
    summary = materialize(
        ranks.join(
            compute_medians(compute_distribution("gross_margin"), sector_keys),
            sector_keys,
            "left",
        )
    )
    return (
        lookup_join(scores, summary, [*sector_keys, "f_score"], spread_by=["cik"])
        .join(percentiles, [*sector_keys, "accruals_ratio"], "left")
        .select(
            *company_columns,
            "peers",
            "score_rank",
            "accruals_percentile",
            median_margin
        )
    )


def rebalance_portfolio(
    monthly_screen: DataFrame, top_n: int, max_age_days: int, calendar_end: date
) -> DataFrame:
    """Return 'enter', 'hold' and 'exit' actions for holding each month's top complete, recent scores."""
    eligible = monthly_screen.filter(
        (col("f_score_signals_available") == len(screen.SIGNALS))
        & (col("days_since_fiscal_year_end") <= max_age_days)
    )
    rank_order = [desc("f_score"), asc_nulls_last("accruals_ratio"), "cik"]
    holdings = keep_top(eligible, ["as_of_date"], rank_order, top_n)

    def build_entry(month: Column, position: Column) -> Column:
        return struct(month.alias("as_of_date"), position.cast("int").alias("position"))

    # Emit each holding for the next month too, with a null position, to mark it as previously held.
    month = col("as_of_date")
    position = col("position")
    entries = array(
        build_entry(month, position), build_entry(shift_month_end(month, 1), lit(None))
    )
    action = first_matching_label(
        {"exit": count(position) == 0, "hold": count("*") == 2}, "enter"
    )
    return (
        holdings.select("cik", inline(entries))
        .filter(month <= calendar_end)
        .groupBy(month, "cik")
        .agg(action.alias("action"), F.max(position).alias("position"))
    )


def estimate_ratio_breakpoints(monthly_screen: DataFrame) -> DataFrame:
    """Estimate market-wide quintile breakpoints for each screening ratio and month-end."""
    values = monthly_screen.unpivot(
        "as_of_date", list(screen.SCREEN_RATIOS), "ratio_name", "value"
    )
    return estimate_quantiles(
        values, ["as_of_date", "ratio_name"], (20, 40, 60, 80), "companies"
    )
