"""Entry points for data quality checks on a directory of input tables.

``imported_versions`` is a version history imported from an external system.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from factvintage.functions.periods import FUNDAMENTAL_GRAINS
from factvintage.operators.skew import SkewSplit
from factvintage.quality import history, raw_facts, rules
from factvintage.settings import DEFAULTS
from factvintage.sources.inputs import Inputs
from factvintage.sources.warehouse import Warehouse

IMPORTED_VERSION_RULES = (
    {"rule": "not_null", "column": "ticker"},
    {"rule": "not_null", "column": "version_number"},
    {"rule": "not_null", "column": "value"},
    {"rule": "not_null", "column": "valid_from"},
    {"rule": "not_null", "column": "is_current"},
    {"rule": "unique", "columns": ["fact_key", "version_number"]},
    {"rule": "accepted_values", "column": "period_grain", "values": FUNDAMENTAL_GRAINS},
    {"rule": "relationships", "column": "metric", "parent": "concept_map"},
)


def check_column_rules(
    spark: SparkSession,
    data_dir: str,
    table: str = "imported_versions",
    config: Iterable[Mapping] = IMPORTED_VERSION_RULES,
) -> DataFrame:
    """Count the violations of each configured rule in an input table."""
    inputs = Inputs(spark, data_dir)
    configured_rules = rules.rules_from_config(config)
    return rules.count_violations(
        rules.count_rows_checked(inputs[table], configured_rules),
        rules.find_violations(inputs[table], configured_rules, inputs),
    )


def check_one_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imported facts that do not have exactly one current version."""
    return history.facts_without_one_current(
        Inputs(spark, data_dir)["imported_versions"]
    )


def check_windows_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imported versions with a wrong version number, an empty window, a gap or an overlap."""
    return history.find_timeline_violations(
        _load_imported_history(spark, data_dir), "row_id"
    )


def check_windows_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imported validity windows that could make an as-of lookup ambiguous."""
    return history.find_ambiguous_windows(
        _load_imported_history(spark, data_dir), "row_id"
    )


def check_versions_differ(
    spark: SparkSession, data_dir: str, tolerance: float = DEFAULTS.tolerance
) -> DataFrame:
    """Find imported versions whose value is within the tolerance of the previous version."""
    return history.find_redundant_versions(
        _load_imported_history(spark, data_dir), "row_id", tolerance
    )


def repair_version_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the imported history with repaired validity windows and quarantine unusable rows."""
    imported_df = Inputs(spark, data_dir)["imported_versions"]
    warehouse = Warehouse(spark, output)
    repaired_df, unusable_df = history.repair_history(
        imported_df, "row_id", DEFAULTS.tolerance
    )
    warehouse.table("unusable_versions").replace(unusable_df)
    return warehouse.table("repaired_versions").replace(repaired_df)


def check_conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate facts with conflicting values within a filing."""
    return raw_facts.find_conflicting_duplicates(Inputs(spark, data_dir)["raw_facts"])


def check_company_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies without data, outside the universe or with an ambiguous registrant."""
    inputs = Inputs(spark, data_dir)
    return raw_facts.find_identity_mismatches(
        inputs["raw_facts"],
        inputs["company_universe"],
        inputs["predecessor_ciks"],
        inputs["ticker_directory"],
    )


def _load_imported_history(spark: SparkSession, data_dir: str) -> SkewSplit:
    return SkewSplit.measure(
        Inputs(spark, data_dir)["imported_versions"], history.FACT_KEY
    )
