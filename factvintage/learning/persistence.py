"""Regression of next year's return on assets on this year's cash and accrual components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, covar_pop, lead, least, var_pop, when

from factvintage.functions.logic import all_of
from factvintage.functions.periods import YEAR_DAYS, is_date_diff_in_range
from factvintage.operators.selection import keep_first

MIN_EXAMPLES = 10

# Tolerance for treating a variance or the correlation matrix determinant as rounding error.
_EPSILON = 1e-12


def build_yearly_examples(spans: DataFrame) -> DataFrame:
    """Build ``cash``, ``accrual`` and next-year ``target`` from each fiscal year's first scores."""
    first_scores = keep_first(spans, ["cik", "fiscal_year_end"], ["valid_from"])
    window = Window.partitionBy("cik").orderBy("fiscal_year_end")
    has_next_year = is_date_diff_in_range(
        "fiscal_year_end", lead("fiscal_year_end").over(window), YEAR_DAYS
    )
    variables = {
        "cash": col("cfo_to_assets"),
        "accrual": col("roa") - col("cfo_to_assets"),
        "target": when(has_next_year, lead("roa").over(window)),
    }
    examples = first_scores.withColumns(variables).select("ticker", *variables)
    return examples.filter(all_of(col(name).between(-1, 1) for name in variables))


def fit_by_sector(examples: DataFrame) -> DataFrame:
    """Fit least-squares weights per sector; null with too few examples or no unique solution.

    With two predictors the normal equations have a closed-form solution in the covariances, so
    all sectors are fitted in a single aggregation.
    """
    cash_variance = var_pop("cash")
    accrual_variance = var_pop("accrual")
    predictor_cov = covar_pop("cash", "accrual")
    cash_target_cov = covar_pop("cash", "target")
    accrual_target_cov = covar_pop("accrual", "target")
    determinant = cash_variance * accrual_variance - predictor_cov * predictor_cov
    is_solvable = (
        (count("*") >= MIN_EXAMPLES)
        & (least(cash_variance, accrual_variance) > _EPSILON**2)
        & (determinant > cash_variance * accrual_variance * _EPSILON)
    )
    divisor = when(is_solvable, determinant)
    cash_weight = (
        cash_target_cov * accrual_variance - accrual_target_cov * predictor_cov
    ) / divisor
    accrual_weight = (
        accrual_target_cov * cash_variance - cash_target_cov * predictor_cov
    ) / divisor
    intercept = (
        avg("target") - cash_weight * avg("cash") - accrual_weight * avg("accrual")
    )
    return examples.groupBy("sector").agg(
        count("*").alias("examples"),
        intercept.alias("intercept"),
        cash_weight.alias("cash_weight"),
        accrual_weight.alias("accrual_weight"),
    )
