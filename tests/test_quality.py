"""Tests that data quality checks detect invalid data."""

import pytest

from factvintage.quality.queries import check_column_rules
from factvintage.quality.rules import rules_from_config
from tests.builders import collect_tuples

FUNDAMENTALS_SCHEMA = """
    version_id string, fact_key string, ticker string, period_grain string, valid_from date,
    valid_to date, is_derived boolean
"""
SCREEN_SCHEMA = (
    "as_of_date date, ticker string, f_score int, f_score_signals_available int"
)


def test_column_rules_are_configurable_for_any_table(spark, awkward_dir):
    config = [
        {"rule": "not_null", "column": "ticker"},
        {"rule": "unique", "columns": "ticker"},
        {"rule": "relationships", "column": "ticker", "parent": "company_universe"},
    ]
    assert collect_tuples(
        check_column_rules(spark, awkward_dir, "predecessor_ciks", config)
    ) == [
        ("not_null", "ticker", 10, 1),
        ("relationships", "ticker", 10, 3),
        ("unique", "ticker", 10, 4),
    ]
    with pytest.raises(ValueError, match="Unknown rule 'positive'"):
        rules_from_config([{"rule": "positive", "column": "value"}])
