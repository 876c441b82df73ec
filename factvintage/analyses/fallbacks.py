"""Reconcile the screen's fallback sources with its preferred ones, using filings that report both."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from factvintage.models.annual import DEBT_SOURCES, metric_columns
from factvintage.operators.distributions import (
    compute_medians,
    compute_value_distribution,
)
from factvintage.session import materialize

METRICS = (
    *(
        "revenue",
        "cost_of_revenue",
        "gross_profit",
        "net_income",
        "net_income_incl_nci",
    ),
    *("long_term_debt", "long_term_debt_current", "long_term_debt_incl_current"),
    *("long_term_debt_incl_leases", "total_debt_reported"),
    *("short_term_borrowings", "commercial_paper"),
)

_FORMULAS = {"revenue_less_cost": "revenue - cost_of_revenue", **DEBT_SOURCES}
_SOURCE_PAIRS = (
    ("net_income", "net_income_incl_nci"),
    ("gross_profit", "revenue_less_cost"),
    *combinations(DEBT_SOURCES, 2),
)
_GROUP_KEYS = ["cik", "preferred", "substitute"]


def reconcile_sources(mapped_facts: DataFrame, tolerance: float) -> DataFrame:
    """Return ``comparisons``, ``mismatches`` and the mismatch ``median_gap`` per company and source pair."""
    by_statement = mapped_facts.groupBy(
        "cik", "accession_number", "period_start", "period_end"
    )
    comparisons = inline(array(*(_compare_sources(*pair) for pair in _SOURCE_PAIRS)))
    diffs = materialize(
        by_statement.agg(*metric_columns(METRICS))
        .select("cik", comparisons)
        .dropna(subset="value")
    )
    is_mismatch = col("value") > tolerance
    counts = diffs.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("comparisons"), count_if(is_mismatch).alias("mismatches")
    )
    medians = compute_medians(
        compute_value_distribution(diffs.filter(is_mismatch), _GROUP_KEYS), _GROUP_KEYS
    )
    return counts.join(medians, _GROUP_KEYS, "left").withColumnRenamed(
        "median", "median_gap"
    )


def _compare_sources(preferred: str, substitute: str) -> Column:
    """Compute the difference relative to the larger magnitude; it is null if either source is null."""
    left, right = (expr(_FORMULAS.get(name, name)) for name in (preferred, substitute))
    relative_diff = try_divide(F.abs(left - right), greatest(F.abs(left), F.abs(right)))
    return struct(
        lit(preferred).alias("preferred"),
        lit(substitute).alias("substitute"),
        when(left == right, 0.0).otherwise(relative_diff).alias("value"),
    )
