"""Tests that incrementally reused versions match a full rebuild. All companies are synthetic."""

from datetime import date
from unittest.mock import patch

import pytest

from factvintage.analyses.queries import retroactive_knowledge_audit
from factvintage.models import lineage as lineage_module
from factvintage.models.lineage import Lineage
from factvintage.session import set_aside
from tests.builders import (
    make_annual_report,
    make_fact,
    write_inputs,
    make_df,
    make_inputs,
    collect_tuples,
)
from tests.comparison import assert_same_rows

TWO_YEAR_FACTS = [
    *make_annual_report(2020, revenue=1),
    *make_annual_report(2021, revenue=2),
]


@pytest.fixture
def computed():
    with patch.object(lineage_module, "set_aside", wraps=set_aside) as write_spy:
        yield lambda: collect_tuples(
            write_spy.call_args.args[0], "ticker", "period_end"
        )


def test_new_facts_recompute_only_affected_periods_and_rekeyed_companies(
    spark, computed
):
    existing_facts = [*TWO_YEAR_FACTS, make_fact(ticker="MOVED", cik="0000000021")]
    successor_fact = make_fact(None, ticker="MOVED", cik="0000000020")
    new_facts = [*make_annual_report(2021, "2023-06-01", revenue=3), successor_fact]
    previous, rebuilt = (
        Lineage.of(make_inputs(spark, facts))
        for facts in (existing_facts, existing_facts + new_facts)
    )

    incremental = rebuilt.following(previous, make_df(spark, "raw_facts", new_facts))

    versions_df = incremental.reusable_versions
    assert computed() == [
        *[("ACME", date(2021, 12, 31))] * 2,
        ("MOVED", date(2022, 12, 31)),
    ]
    assert_same_rows(versions_df, rebuilt.reusable_versions)


def test_audit_recomputes_only_periods_with_later_filings(spark, tmp_path, computed):
    input_dir = write_inputs(
        tmp_path,
        [*TWO_YEAR_FACTS, *make_annual_report(2021, "2023-03-01", revenue=2000)],
    )
    findings_df = retroactive_knowledge_audit(spark, input_dir, date(2023, 3, 1))
    assert computed() == [("ACME", date(2021, 12, 31))]
    assert collect_tuples(findings_df, "value", "finding") == [(2, "flagged_later")]
