"""Test queries on synthetic filings against hand-computed results, without reference SQL."""

from datetime import date

import pytest

from factvintage.catalog import QUERIES
from tests.builders import make_annual_report, make_fact, write_inputs, collect_tuples

MILLION = 1e6
QUARTERS = [
    ("01-01", "03-31"),
    ("04-01", "06-30"),
    ("07-01", "09-30"),
    ("10-01", "12-31"),
]

# Revenue: refiled unchanged, changed within tolerance, restated, then switched to another tag.
# Capex: a scale error, its correction, a drop to zero, then nonzero again. Net income: unchanged.
REVISED_FACTS = [
    make_fact(80 * MILLION, "2023-02-01"),
    make_fact(80 * MILLION, "2023-03-01"),
    make_fact(80 * MILLION + 8, "2023-04-01"),
    make_fact(76 * MILLION, "2023-05-01"),
    make_fact(95 * MILLION, "2023-06-01", concept="sales"),
    *(
        make_fact(v, f"2023-0{n}-01", concept="capex")
        for n, v in enumerate((2e3, 2 * MILLION, 0, MILLION), 2)
    ),
    make_fact(19 * MILLION, "2023-05-01", concept="net_income"),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, facts: QUERIES[name](spark, write_inputs(tmp_path, facts))


def make_interim_fact(value, filed_date, start, end):
    return make_fact(
        value,
        filed_date,
        period_start=f"2022-{start}",
        period_end=f"2022-{end}",
        form="10-Q",
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("restatement_summary", [(10, 3, 1, 6)]),
        (
            "restatements_by_metric",
            [("capex", 3, 1), ("net_income", 0, 0), ("revenue", 3, 1)],
        ),
        (
            "concept_switches",
            [("capex", 3, 0, 0, None, 50_000), ("revenue", 2, 1, 50, 25, 5)],
        ),
        (
            "version_summary",
            [
                (None, 3, 2, 66.67, 5, 1, 0),
                ("capex", 1, 1, 100, 3, 0, 0),
                ("net_income", 1, 0, 0, 0, 0, 0),
                ("revenue", 1, 1, 100, 2, 1, 0),
            ],
        ),
    ],
)
def test_revision_summaries(run, name, expected):
    assert collect_tuples(run(name, REVISED_FACTS)) == expected


def test_genuine_revisions_exclude_corrections_and_tag_switches(run):
    assert collect_tuples(run("export_restatements_by_metric", REVISED_FACTS[:7])) == [
        ("capex", 1, 1, 1, 0, 0, 1),
        ("revenue", 1, 1, 1, 1, 1, 0),
    ]


def test_revisions_are_formatted_and_sorted_largest_first(run):
    assert [
        row.revision for row in run("largest_restatements", REVISED_FACTS).collect()
    ] == [
        "0.0M -> 2.0M (+99900.0%)",
        "2.0M -> 0.0M (-100.0%)",
        "76.0M -> 95.0M (+25.0%)",
        "80.0M -> 76.0M (-5.0%)",
        "80.0M -> 80.0M (+0.0%)",
        None,
    ]


def test_ratio_requires_overlapping_validity_intervals(run):
    assert collect_tuples(
        run("ratio_versions", REVISED_FACTS), "ratio", "valid_from", "valid_to"
    ) == [
        (0.2, date(2023, 6, 2), None),
        (0.25, date(2023, 5, 2), date(2023, 6, 2)),
    ]


def test_trailing_year_reflects_quarterly_revisions_and_includes_derived_q4(run):
    facts = [
        make_interim_fact(10 * n, "2022-11-01", *QUARTERS[n - 1]) for n in (1, 2, 3)
    ]
    facts += [make_interim_fact(60, "2022-11-01", "01-01", "09-30"), make_fact(100)]
    facts += [make_interim_fact(15, "2023-05-01", *QUARTERS[0])]
    assert collect_tuples(
        run("trailing_year_versions", facts), "value", "valid_from", "valid_to"
    ) == [
        (100, date(2023, 2, 15), date(2023, 5, 2)),
        (105, date(2023, 5, 2), None),
    ]


def test_interim_quarters_require_ytd_periods_ending_80_to_100_days_apart(run):
    ytd_by_period_end = {"03-21": 1, "03-22": 2, "04-11": 3, "04-12": 4, "06-30": 10}
    facts = [
        make_interim_fact(value, "2022-08-01", "01-01", end)
        for end, value in ytd_by_period_end.items()
    ]
    quarters_df = run("derived_interim_quarters", facts)
    assert collect_tuples(quarters_df, "fiscal_quarter", "period_start", "value") == [
        (2, date(2022, 3, 23), 8),
        (2, date(2022, 4, 12), 7),
    ]


def test_zero_commercial_paper_counts_as_reported(run):
    facts = [
        *make_annual_report(2019, short_term_borrowings=5),
        *make_annual_report(2020, commercial_paper=0),
        *make_annual_report(2021, short_term_borrowings=5, commercial_paper=5),
        *make_annual_report(2022, short_term_borrowings=0, commercial_paper=1),
    ]
    actual = collect_tuples(
        run("commercial_paper_check", facts), "last_period", "pattern"
    )
    assert [pattern for _, pattern in actual] == [
        "borrowings only",
        "commercial paper only",
        "both: paper within borrowings",
        "both: paper exceeds borrowings (likely reclassified)",
    ]


def test_screen_history_reports_score_change_reason(run):
    facts = [
        *make_annual_report(2022, revenue=1, operating_cash_flow=1),
        *make_annual_report(2022, "2023-06-30", operating_cash_flow=-1),
        *make_annual_report(2023, revenue=1, operating_cash_flow=1),
    ]
    changes_df = run("export_screen_history", facts).filter(
        "change_reason != 'No change'"
    )
    assert collect_tuples(
        changes_df, "as_of_date", "f_score_change", "change_reason"
    ) == [
        (date(2023, 7, 31), -1, "Revised data for same fiscal year"),
        (date(2024, 2, 29), 1, "New annual report"),
    ]


def test_tag_agreement_requires_same_sign_and_values_within_tolerance(run):
    first_filing = {
        "revenue": 10_000,
        "sales": 5,
        "near": 9_999.5,
        "far": 10_002,
        "minus": -10_000,
    }
    facts = [make_fact(value, concept=tag) for tag, value in first_filing.items()]
    second_filing = {"revenue": 1, "near": 2, "sales": 0}
    facts += [
        make_fact(value, "2023-03-01", concept=tag)
        for tag, value in second_filing.items()
    ]
    assert collect_tuples(run("tag_pair_agreement", facts)) == [
        ("near", "revenue", False, 2, 1, 1),
        ("revenue", "sales", True, 1, 0, 1),
    ]


def test_fallbacks_are_reconciled_within_same_filing(run):
    facts = [
        *make_annual_report(2019, net_income=0, net_income_incl_nci=0, gross_profit=1),
        *make_annual_report(2020, net_income=3, net_income_incl_nci=4),
        *make_annual_report(2021, net_income=-1, net_income_incl_nci=1),
        *make_annual_report(
            2022, revenue=9, cost_of_revenue=5, gross_profit=4, net_income=1
        ),
        *make_annual_report(2022, "2023-09-01", net_income_incl_nci=1),
        *make_annual_report(
            2022, long_term_debt=6, commercial_paper=2, total_debt_reported=16
        ),
    ]
    assert collect_tuples(run("fallback_reconciliation", facts).drop("cik")) == [
        ("gross_profit", "revenue_less_cost", 1, 0, None),
        ("net_income", "net_income_incl_nci", 3, 2, 1.125),
        ("noncurrent_plus_current", "company_reported_total", 1, 1, 0.5),
    ]
