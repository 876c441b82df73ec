"""Test backtests and coverage reports on synthetic filings against hand-computed results."""

from collections import Counter
from datetime import date

from factvintage.analyses import queries
from factvintage.analyses.backtests import rebalance_portfolio
from tests.builders import (
    make_annual_report,
    make_fact,
    write_inputs,
    make_df,
    collect_tuples,
)

MONTHLY_SCHEMA = """
    as_of_date date, cik string, f_score int, f_score_signals_available int,
    days_since_fiscal_year_end int, accruals_ratio double
"""


def assign_company(ticker, facts):
    return [{**row, "ticker": ticker, "cik": f"{ord(ticker):010d}"} for row in facts]


def test_coverage_uses_only_latest_year_without_fallbacks(spark, tmp_path):
    facts = [
        *make_annual_report(2021, revenue=1, net_income=1),
        *make_annual_report(2022, revenue=0, total_assets=5, net_income_incl_nci=1),
        make_fact(
            concept="current_assets",
            period_start=None,
            period_end="2023-01-31",
            form="10-Q",
        ),
        *assign_company("B", make_annual_report(2022, total_assets=5)),
    ]
    coverage_df = queries.coverage_by_company(spark, write_inputs(tmp_path, facts))
    acme, company_without_fiscal_year = coverage_df.collect()
    assert acme.fiscal_year_end == date(2022, 12, 31)
    assert (acme.revenue, acme.total_assets, acme[2:].count("MISSING")) == (
        "ok",
        "ok",
        9,
    )
    assert tuple(company_without_fiscal_year) == ("B", None, *["MISSING"] * 11)


def test_lookahead_bias_affects_months_before_restatement(spark, tmp_path):
    facts = [
        *make_annual_report(2022, revenue=1, operating_cash_flow=1),
        *make_annual_report(2022, "2023-06-30", operating_cash_flow=-1),
    ]
    monthly_rows = collect_tuples(
        queries.lookahead_bias(spark, write_inputs(tmp_path, facts)).drop("cik")
    )
    assert Counter(
        (as_of_date <= date(2023, 6, 30), *scores)
        for as_of_date, *scores in monthly_rows
    ) == {
        (True, 1, 1, 0, 1, -1): 5,
        (False, 0, 1, 0, 1, 0): 18,
    }


def test_score_change_causes_list_changed_inputs_within_three_years(spark, tmp_path):
    facts = [
        *(row for year in (2019, 2020) for row in make_annual_report(year, revenue=5)),
        *(
            row
            for year in (2019, 2020)
            for row in make_annual_report(year, "2023-06-30", revenue=6)
        ),
        *make_annual_report(2022, revenue=1, operating_cash_flow=1, capex=3),
        *make_annual_report(
            2022, "2023-06-30", operating_cash_flow=-1, capex=3, net_income=2
        ),
        *make_annual_report(2022, "2023-09-01", revenue=2),
        *make_annual_report(2023, revenue=1, operating_cash_flow=1),
    ]
    causes_df = queries.score_change_causes(spark, write_inputs(tmp_path, facts))
    july = date(2023, 7, 31)
    assert collect_tuples(causes_df.drop("cik")) == [
        (july, "net_income", date(2022, 12, 31), None, 2, "added", -1),
        (july, "operating_cash_flow", date(2022, 12, 31), 1, -1, "restated", -1),
        (july, "revenue", date(2020, 12, 31), 5, 6, "restated", -1),
    ]


def test_sector_ranks_allow_ties_and_ignore_null_ratios(spark, tmp_path):
    latest_amounts = {
        "A": {"net_income": 10, "operating_cash_flow": 20, "gross_profit": 25},
        "B": {"net_income": 10, "operating_cash_flow": 20, "gross_profit": 75},
        "C": {"net_income": 10, "operating_cash_flow": -10},
        "D": {"operating_cash_flow": -10},
        "E": {"net_income": 10, "operating_cash_flow": -10},
    }
    facts = [
        row
        for ticker, amounts in latest_amounts.items()
        for year, extra_amounts in ((2021, {}), (2022, amounts))
        for row in assign_company(
            ticker,
            make_annual_report(year, revenue=100, total_assets=100, **extra_amounts),
        )
    ]
    input_dir = write_inputs(
        tmp_path, facts, company_universe=[(ticker, "Tools") for ticker in "ABCD"]
    )
    ranks_df = queries.sector_ranks(spark, input_dir).filter(
        "as_of_date = '2023-02-28'"
    )
    assert collect_tuples(ranks_df.drop("cik", "as_of_date")) == [
        ("A", "Tools", 3, 4, 1, 2 / 3, 0.5),
        ("B", "Tools", 3, 4, 1, 2 / 3, 0.5),
        ("C", "Tools", 1, 4, 3, 1, 0.5),
        ("D", "Tools", 0, 4, 4, None, 0.5),
        ("E", "Unassigned", 1, 1, 1, 1, None),
    ]


def test_rebalance_selects_complete_recent_scores_and_breaks_ties(spark):
    jan, feb, mar, apr = (
        date(2023, *month_end) for month_end in ((1, 31), (2, 28), (3, 31), (4, 30))
    )
    scores = [
        (jan, "incomplete", 8, 8, 0, 0.0),
        (jan, "stale", 9, 9, 551, 0.0),
        (jan, "c", 5, 9, 0, None),
        (jan, "d", 5, 9, 0, 0.2),
        (jan, "e", 5, 9, 0, 0.1),
        (jan, "f", 5, 9, 0, 0.2),
        (feb, "c", 6, 9, 550, None),
        (feb, "e", 5, 9, 0, 0.1),
        (apr, "e", 5, 9, 0, 0.1),
    ]
    trades_df = rebalance_portfolio(
        make_df(spark, MONTHLY_SCHEMA, scores), 2, max_age_days=550, calendar_end=apr
    )
    assert collect_tuples(trades_df) == [
        (jan, "d", "enter", 2),
        (jan, "e", "enter", 1),
        (feb, "c", "enter", 1),
        (feb, "d", "exit", None),
        (feb, "e", "hold", 2),
        (mar, "c", "exit", None),
        (mar, "e", "exit", None),
        (apr, "e", "enter", 1),
    ]


def test_mapping_change_impact_compares_each_draft_with_current_map(spark, tmp_path):
    facts = [make_fact(80, "2023-02-01"), make_fact(95, "2023-03-01", concept="sales")]
    drafts = {
        "same": [("revenue", "revenue", 1), ("sales", "revenue", 2)],
        "incomplete": [("revenue", "revenue", 1), ("sales", "revenue", None)],
        "twice": [
            ("sales", "capex", 1),
            ("sales", "revenue", 1),
            ("sales", "revenue", 2),
        ],
        "unused": [("turnover", "revenue", 1)],
    }
    rows = [
        (name, *entry, "USD", "duration")
        for name, draft in drafts.items()
        for entry in draft
    ]
    input_dir = write_inputs(tmp_path, facts, concept_map_drafts=rows)
    assert collect_tuples(queries.mapping_change_impact(spark, input_dir)) == [
        ("incomplete", "revenue", 1, 0, 0, 1, 1, 1),
        ("same", "revenue", 1, 1, 1, 1, 1, 1),
        ("twice", "capex", 1, 0, 0, 0, 0, 0),
        ("twice", "revenue", 1, 0, 0, 1, 1, 1),
        ("unused", "revenue", 0, 0, 0, 1, 1, 1),
    ]
