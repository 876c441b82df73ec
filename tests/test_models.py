"""Tests for the data models' business rules, each using a few handwritten filings."""

from datetime import date

from pyspark.sql.functions import col

from factvintage.models.dimensions import build_date_dimension
from factvintage.models.lineage import Lineage
from factvintage.settings import DEFAULTS, Settings
from factvintage.sources.validation import get_rejected_facts
from tests.builders import (
    make_annual_report,
    make_fact,
    make_df,
    make_inputs,
    collect_tuples,
)


def make_lineage(spark, facts, settings=DEFAULTS, **reference_tables):
    return Lineage.of(make_inputs(spark, facts, **reference_tables), settings)


def make_company_facts(ticker, *reports):
    return [
        {**row, "ticker": ticker, "cik": ticker} for report in reports for row in report
    ]


def test_rejection_reason_is_first_failed_rule(spark):
    facts = [
        make_fact(None, "bad", form="8-K", accession_number=None),
        make_fact(None, "bad", form="8-K"),
        make_fact(None, "bad"),
        make_fact(float("inf")),
        make_fact(
            -1.0, period_start="2030-01-01", concept="Unmapped", accession_number=""
        ),
    ]
    reasons = [
        row.reason
        for row in get_rejected_facts(make_df(spark, "raw_facts", facts)).collect()
    ]
    assert reasons == ["missing_key", "bad_form", "bad_date", "bad_value"]


def test_history_is_keyed_to_current_registrant(spark):
    filers = [("HEIR", 1), ("HEIR", 3), ("ORPHAN", 4), ("ORPHAN", 5)]
    facts = [
        make_fact(1, f"2023-02-0{cik}", ticker=ticker, cik=f"{cik:010d}")
        for ticker, cik in filers
    ]
    facts.append(make_fact(None, ticker="HEIR", cik="0000000002"))
    predecessors = [
        ("1", "HEIR"),
        ("2", "SOMEONE ELSE"),
        ("04", "ORPHAN"),
        ("5", "ORPHAN"),
    ]
    staged_df = make_lineage(spark, facts, predecessor_ciks=predecessors).staged_facts
    cik_mapping_df = staged_df.select(
        col("filer_cik").cast("int"), col("cik").cast("int")
    )
    assert dict(collect_tuples(cik_mapping_df)) == {1: 2, 3: 2, 4: 4, 5: 5}


def test_annual_grain_considers_lower_priority_tags_but_not_dropped_duplicates(spark):
    quarterly_fact = make_fact(1.0, form="10-Q", frame="CY2022")
    facts = make_company_facts("TAG", [quarterly_fact, make_fact(2.0, concept="sales")])
    facts += make_company_facts("COPY", [quarterly_fact, make_fact(0.5)])
    assert collect_tuples(
        make_lineage(spark, facts).mapped_facts, "ticker", "value", "period_grain"
    ) == [
        ("COPY", 1.0, "trailing_twelve_months"),
        ("TAG", 1.0, "annual"),
    ]


def test_value_and_scale_tolerances_are_configurable(spark):
    facts = [
        make_fact(value, f"2023-0{month}-01")
        for month, value in enumerate((0.11, 100, 101), 1)
    ]
    columns = ("value", "is_scale_error")
    lenient_settings = Settings(tolerance=0.05, scale_log_tolerance=0.1)
    strict_df = make_lineage(spark, facts).fact_versions
    lenient_df = make_lineage(spark, facts, lenient_settings).fact_versions
    assert collect_tuples(strict_df, *columns) == [
        (0.11, False),
        (100, False),
        (101, False),
    ]
    assert collect_tuples(lenient_df, *columns) == [(0.11, True), (100, False)]


def test_reported_q4_overrides_derived_q4(spark):
    base_facts = [
        make_fact(120),
        make_fact(87, "2022-11-01", period_end="2022-09-30", form="10-Q"),
    ]
    facts = make_company_facts("DERIVED", base_facts)
    facts += make_company_facts(
        "REPORTED", base_facts, [make_fact(30, "2024-02-14", period_start="2022-10-01")]
    )
    quarters_df = make_lineage(spark, facts).fundamentals.filter(
        "period_grain = 'quarter'"
    )
    assert collect_tuples(quarters_df, "ticker", "value", "is_derived") == [
        ("DERIVED", 33, True),
        ("REPORTED", 30, False),
    ]


def test_total_debt_uses_and_records_first_available_source(spark):
    balances = (
        {"long_term_debt_incl_current": 0, "long_term_debt": 9, "commercial_paper": 1},
        {"long_term_debt": 10, "short_term_borrowings": 2, "commercial_paper": 1},
        {
            "total_debt_reported": 20,
            "long_term_debt_incl_leases": 9,
            "commercial_paper": 1,
        },
        {"long_term_debt_incl_leases": 30},
        {"short_term_borrowings": 2, "long_term_debt_current": 3},
    )
    reports = (
        make_annual_report(year, revenue=1, **amounts)
        for year, amounts in enumerate(balances, 2015)
    )
    years_df = make_lineage(
        spark, make_company_facts("ACME", *reports)
    ).year_spans.orderBy("fiscal_year_end")
    assert [(row.total_debt, row.total_debt_source) for row in years_df.collect()] == [
        (1, "long_term_debt_incl_current"),
        (12, "noncurrent_plus_current"),
        (20, "company_reported_total"),
        (30, "incl_finance_leases"),
        (None, None),
    ]


def test_year_over_year_comparison_requires_consecutive_years_and_matching_sources(
    spark,
):
    def make_report(year, **amounts):
        return make_annual_report(year, revenue=50, total_assets=100, **amounts)

    standard = {"net_income": 5, "long_term_debt": 10}
    alternate = {"net_income_incl_nci": 5, "total_debt_reported": 10}
    facts = [
        *make_company_facts(
            "ALIKE",
            make_report(2020),
            make_report(2021, **standard),
            make_report(2022, **standard),
        ),
        *make_company_facts(
            "GAP",
            make_report(2019),
            make_report(2020, **standard),
            make_report(2022, **standard),
        ),
        *make_company_facts(
            "UNLIKE",
            make_report(2020),
            make_report(2021, **alternate),
            make_report(2022, **standard),
        ),
    ]
    latest_df = make_lineage(spark, facts).screen_spans.filter("valid_to IS NULL")
    assert collect_tuples(
        latest_df, "cik", "roa", "prior_roa", "prior_leverage", "f_roa_improving"
    ) == [
        ("ALIKE", 0.05, 0.05, 0.1, 0),
        ("GAP", None, None, None, None),
        ("UNLIKE", 0.05, None, None, None),
    ]


def test_month_end_filing_first_appears_in_next_monthly_snapshot(spark):
    lineage = make_lineage(
        spark, [make_fact(1, "2023-01-31")], Settings(calendar_end=date(2023, 4, 29))
    )
    months = collect_tuples(
        lineage.screening_monthly, "as_of_date", "days_since_fiscal_year_end"
    )
    assert months == [(date(2023, 2, 28), 59), (date(2023, 3, 31), 90)]


def test_date_dimension_covers_configured_range(spark):
    settings = Settings(calendar_start=date(2024, 2, 28), calendar_end=date(2024, 3, 1))
    assert collect_tuples(build_date_dimension(spark, settings)) == [
        (date(2024, 2, 28), 2024, 1, 2, False),
        (date(2024, 2, 29), 2024, 1, 2, True),
        (date(2024, 3, 1), 2024, 1, 3, False),
    ]
