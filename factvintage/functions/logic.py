"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, explode, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode the labels of all true conditions into one row each."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return explode(array_compact(labels))
