"""Declarative data quality rules, and queries to find and count their violations."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from factvintage.functions.logic import all_of, any_of
from factvintage.operators.joins import broadcast_if_small
from factvintage.operators.skew import repartition_by_workload
from factvintage.operators.suspects import GROUP_HASH, group_hash, suspect_rows
from factvintage.session import materialize
from factvintage.sources.inputs import TableSource


@dataclass(frozen=True)
class RowRule:
    """A row-level rule, evaluated on the table or on a ``view`` derived from it.

    Row rules with the same view are evaluated in a single pass.
    """

    name: str
    broken: Column
    columns: tuple[str, ...] = ()
    view: Callable[[DataFrame], DataFrame] | None = None
    parent: ClassVar[None] = None


@dataclass(frozen=True)
class TableRule:
    """A table-level rule. ``find`` takes the table, then the ``parent`` table if one is set."""

    name: str
    find: Callable[..., DataFrame]
    columns: tuple[str, ...] = ()
    parent: str | None = None


Rule = RowRule | TableRule


def not_null(column: str) -> Rule:
    """Build a rule that reports each row where the column is null."""
    return RowRule("not_null", isnull(column), (column,))


def unique(columns: str | Sequence[str]) -> Rule:
    """Build a rule that reports each duplicate key, ignoring keys that contain a null."""
    keys = (columns,) if isinstance(columns, str) else tuple(columns)
    return TableRule("unique", lambda df: find_duplicate_keys(df, keys), keys)


def unique_id(column: str) -> Rule:
    """Build a ``unique`` rule optimized for a stored column that cannot have hot keys."""
    return TableRule(
        "unique", lambda df: find_duplicate_keys(df, [column], rarely=True), (column,)
    )


def accepted_values(column: str, values: Sequence) -> Rule:
    """Build a rule that reports each distinct non-null value not in ``values``."""

    def find_invalid_values(df: DataFrame) -> DataFrame:
        return df.filter(~col(column).isin(*values)).groupBy(column).count()

    return TableRule("accepted_values", find_invalid_values, (column,))


def relationships(column: str, parent: str, parent_column: str | None = None) -> Rule:
    """Build a rule that reports each row whose non-null foreign key is not in the parent table."""

    def find_orphans(df: DataFrame, parent_df: DataFrame) -> DataFrame:
        # Compare distinct keys to avoid shuffling full rows.
        parent_keys_df = parent_df.select(parent_column or column)
        orphan_keys_df = materialize(
            df.select(column).distinct().exceptAll(parent_keys_df)
        )
        return df.join(broadcast_if_small(orphan_keys_df), column, "semi")

    return TableRule("relationships", find_orphans, (column,), parent)


_CONFIGURABLE_RULES = {
    rule.__name__: rule for rule in (not_null, unique, accepted_values, relationships)
}


def rules_from_config(config: Iterable[Mapping]) -> list[Rule]:
    """Build rules from config entries of the form ``{"rule": <function name>, <kwargs>}``."""
    rules = []
    for entry in config:
        kwargs = dict(entry)
        name = kwargs.pop("rule", None)
        if name not in _CONFIGURABLE_RULES:
            raise ValueError(
                f"Unknown rule {name!r}; choose from {', '.join(_CONFIGURABLE_RULES)}"
            )
        rules.append(_CONFIGURABLE_RULES[name](**kwargs))
    return rules


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], rarely: bool = False
) -> DataFrame:
    """Return duplicate keys with their ``count``, ignoring keys that contain a null.

    Set ``rarely`` when duplicates are rare. Map-side aggregation would hold an entire file split
    in memory for no benefit, so key hashes are repartitioned into bounded tasks before counting.
    """
    non_null_df = df.filter(all_of(col(key).isNotNull() for key in keys))
    hashes_df = non_null_df.select(group_hash(keys))
    if rarely:
        hashes_df = repartition_by_workload(hashes_df, [GROUP_HASH], df.count())
    duplicate_hashes_df = hashes_df.groupBy(GROUP_HASH).count().filter(col("count") > 1)
    return (
        suspect_rows(non_null_df, keys, duplicate_hashes_df)
        .groupBy(*keys)
        .count()
        .filter(col("count") > 1)
    )


def find_violations(
    df: DataFrame, rules: Sequence[Rule], parent_tables: TableSource
) -> DataFrame:
    """Return one row per violation: ``rule``, ``column_name`` and the JSON record in ``found``."""
    if not rules:
        raise ValueError("There are no rules to check")
    record_json = to_json(struct("*")).alias("found")
    violation_dfs = []
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    for view in dict.fromkeys(rule.view for rule in row_rules):
        view_rules = [rule for rule in row_rules if rule.view is view]
        failed_rule_ids = array_compact(
            array(*(when(rule.broken, _tag(rule)) for rule in view_rules))
        )
        invalid_df = (view(df) if view else df).filter(
            any_of(rule.broken for rule in view_rules)
        )
        violation_dfs.append(invalid_df.select(inline(failed_rule_ids), record_json))
    for rule in rules:
        if isinstance(rule, TableRule):
            invalid_df = (
                rule.find(df, parent_tables[rule.parent])
                if rule.parent
                else rule.find(df)
            )
            violation_dfs.append(invalid_df.select(*_rule_id_fields(rule), record_json))
    return reduce(DataFrame.unionByName, violation_dfs)


def count_rows_checked(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with ``rule``, ``column_name`` and ``rows_checked``."""
    row_count_df = df.agg(count("*").alias("rows_checked"))
    return row_count_df.select(inline(array(*map(_tag, rules))), "rows_checked")


def count_violations(checked_rules: DataFrame, violations: DataFrame) -> DataFrame:
    """Add a ``violations`` count to each checked rule, defaulting to zero."""
    join_keys = [name for name in checked_rules.columns if name != "rows_checked"]
    counts_df = violations.groupBy(*join_keys).agg(count("*").alias("violations"))
    return checked_rules.join(counts_df, join_keys, "left").fillna({"violations": 0})


def _rule_id_fields(rule: Rule) -> tuple[Column, Column]:
    return lit(rule.name).alias("rule"), lit(",".join(rule.columns)).alias(
        "column_name"
    )


def _tag(rule: Rule) -> Column:
    return struct(*_rule_id_fields(rule))
