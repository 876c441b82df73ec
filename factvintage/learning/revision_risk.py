"""Point-in-time revision risk models. Features only use data available on the filing date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    floor,
    least,
    lit,
    ln,
    log10,
    unix_date,
    when,
)

from factvintage.analyses.restatements import SHARE_COUNT_METRIC
from factvintage.functions.numbers import is_scale_shift
from factvintage.functions.periods import period_days
from factvintage.learning.binary import ScoringResult, fit_and_score
from factvintage.session import materialize
from factvintage.settings import DEFAULTS

RESTATEMENT_HORIZON_DAYS = 730

# Smoothing prior: assume a 5% restatement rate for a company with no filing history.
_PRIOR_RESTATEMENTS, _PRIOR_FACTS = 5, 100


def annualized_log_magnitude(is_money: Column) -> Column:
    """Return ``log10(abs(value))``, with monetary flows annualized."""
    years = when(is_money & (period_days() > 0), period_days() / 365).otherwise(1.0)
    return log10(F.abs("value")) - log10(years)


def predict_restatement_risk(
    versions: DataFrame, train_before: date, test_range: tuple[date, date]
) -> ScoringResult:
    """Predict the ``risk`` that a newly filed fact is restated within two years.

    Features describe the fact, the filing and the company's restatement rate to date. Leave
    two years between the training and test periods, or training labels leak test-period data.
    """
    filed_date = col("first_filed_date")
    days_valid = datediff("valid_to", "valid_from")
    age_in_quarters = least(floor(datediff(filed_date, "period_end") / 90), lit(5))
    history = materialize(
        versions.select(
            "fact_key",
            "cik",
            "metric",
            filed_date,
            "is_restatement",
            concat_ws(" in ", "period_grain", "form").alias("kind"),
            age_in_quarters.cast("string").alias("age_in_quarters"),
            coalesce(days_valid <= RESTATEMENT_HORIZON_DAYS, lit(False)).alias(
                "restated"
            ),
        )
    )
    cumulative_window = Window.partitionBy("cik").orderBy(filed_date)
    restatement_count = (
        F.sum(count_if("is_restatement")).over(cumulative_window) + _PRIOR_RESTATEMENTS
    )
    fact_count = F.sum(count("*")).over(cumulative_window) + _PRIOR_FACTS
    log_rates = history.groupBy("cik", filed_date).agg(
        F.round(ln(restatement_count / fact_count), 1).alias("record")
    )
    examples = history.filter(~col("is_restatement")).join(
        log_rates, ["cik", "first_filed_date"]
    )
    feature_cols = ["metric", "kind", "age_in_quarters", "record"]
    predictions, auc = fit_and_score(
        examples,
        feature_cols,
        "restated",
        filed_date < train_before,
        filed_date.between(*test_range),
    )
    risk = col("probability").alias("risk")
    return ScoringResult(
        predictions.select("fact_key", "metric", filed_date, "restated", risk), auc
    )


def predict_scale_errors(versions: DataFrame, train_before: date) -> ScoringResult:
    """Predict the scale error probability for versions filed on or after ``train_before``.

    The ``suspicion`` score is based on the metric and on the value's deviation from the company's
    mean log magnitude for it on earlier filing dates, falling back to the same date.
    """
    filed_date = col("first_filed_date")
    series_window = Window.partitionBy("cik", "metric").orderBy(unix_date(filed_date))
    historical_mean = avg("magnitude").over(
        series_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    baseline = coalesce(historical_mean, avg("magnitude").over(series_window))
    has_scale_shift = is_scale_shift(
        col("previous_version_value"), col("value"), DEFAULTS.scale_log_tolerance
    )
    magnitude = annualized_log_magnitude(is_money=col("metric") != SHARE_COUNT_METRIC)
    with_magnitude = versions.filter(col("value") != 0).withColumn(
        "magnitude", magnitude
    )
    output_cols = ["version_id", "metric", "first_filed_date", "is_scale_error"]
    features = {
        "distance": F.round(least(F.abs(col("magnitude") - baseline), lit(3.0)), 1),
        "is_first_filing": historical_mean.isNull(),
        "jumped": has_scale_shift,
    }
    examples = with_magnitude.withColumns(features).select(*output_cols, *features)
    is_train = filed_date < train_before
    predictions, auc = fit_and_score(
        examples, ["metric", *features], "is_scale_error", is_train, ~is_train
    )
    return ScoringResult(
        predictions.select(*output_cols, col("probability").alias("suspicion")), auc
    )
