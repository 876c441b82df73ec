"""End-to-end CLI tests on a synthetic company's input files, with hand-calculated expected values."""

import json
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from factvintage.analyses.named import ANALYSES, run_analysis
from factvintage.cli import main
from factvintage.plans.exports import EXPORTS
from factvintage.sources.warehouse import Warehouse
from tests.builders import CONCEPT_MAP, collect_tuples

ANNUAL_PERIODS = {
    year: (f"{year}-01-01", f"{year}-12-31") for year in range(2019, 2023)
}
YEAR_END_PERIODS = {year: (None, end) for year, (_, end) in ANNUAL_PERIODS.items()}
FIRST_QUARTER = ("2022-01-01", "2022-03-31")
TRAILING_YEAR = ("2021-10-01", "2022-09-30")

# Each entry is (filing date, form, period, amounts by tag in millions).
PREDECESSOR_FILINGS = (
    ("2020-02-14", "10-K", ANNUAL_PERIODS[2019], {"net_income": 5}),
    ("2020-02-14", "10-K", YEAR_END_PERIODS[2019], {"total_assets": 380}),
)
COMPANY_FILINGS = (
    ("2021-02-16", "10-K", ANNUAL_PERIODS[2020], {"turnover": 90}),
    ("2021-02-16", "10-K", YEAR_END_PERIODS[2020], {"total_assets": 400}),
    ("2022-02-15", "10-K", ANNUAL_PERIODS[2020], {"revenue": 92}),
    (
        "2022-02-15",
        "10-K",
        ANNUAL_PERIODS[2021],
        {"revenue": 100, "gross_profit": 40, "net_income": 8},
    ),
    (
        "2022-02-15",
        "10-K",
        ANNUAL_PERIODS[2021],
        {"operating_cash_flow": 10, "diluted_shares": 10},
    ),
    (
        "2022-02-15",
        "10-K",
        YEAR_END_PERIODS[2021],
        {"total_assets": 450, "long_term_debt": 100},
    ),
    (
        "2022-02-15",
        "10-K",
        YEAR_END_PERIODS[2021],
        {"current_assets": 150, "current_liabilities": 100},
    ),
    ("2022-05-05", "10-Q", FIRST_QUARTER, {"revenue": 28}),
    ("2022-08-04", "10-Q", ("2022-01-01", "2022-06-30"), {"revenue": 57}),
    ("2022-11-03", "10-Q", ("2022-01-01", "2022-09-30"), {"revenue": 87}),
    (
        "2022-11-03",
        "10-Q",
        TRAILING_YEAR,
        {"net_income": 14, "operating_cash_flow": 99},
    ),
    ("2023-02-01", "8-K", ANNUAL_PERIODS[2022], {"net_income": 15}),
    ("2023-02-14", "10-K", ANNUAL_PERIODS[2021], {"revenue": 100}),
    ("2023-02-14", "10-K", ANNUAL_PERIODS[2021], {"revenue": 100}),
    (
        "2023-02-14",
        "10-K",
        ANNUAL_PERIODS[2022],
        {"revenue": 120, "sales": 121, "gross_profit": 54},
    ),
    (
        "2023-02-14",
        "10-K",
        ANNUAL_PERIODS[2022],
        {"net_income": 15, "operating_cash_flow": 20},
    ),
    ("2023-02-14", "10-K", ANNUAL_PERIODS[2022], {"diluted_shares": 0.01}),
    (
        "2023-02-14",
        "10-K",
        YEAR_END_PERIODS[2022],
        {"total_assets": 500, "long_term_debt": 90, "payables": 40},
    ),
    (
        "2023-02-14",
        "10-K",
        YEAR_END_PERIODS[2022],
        {"current_assets": 180, "current_liabilities": 100},
    ),
    ("2023-02-14", "10-K", YEAR_END_PERIODS[2022], {"shareholders_equity": 200}),
    ("2023-02-14", "10-K/A", YEAR_END_PERIODS[2022], {"total_assets": 505}),
    ("2023-05-04", "10-Q", FIRST_QUARTER, {"revenue": 28.000001}),
    ("2023-06-30", "10-K/A", ANNUAL_PERIODS[2022], {"revenue": 114}),
    ("2024-02-13", "10-K", ANNUAL_PERIODS[2022], {"diluted_shares": 10}),
    ("2024-02-13", "10-K", YEAR_END_PERIODS[2022], {"total_equity": 204}),
)


def make_document(cik, filings):
    tags = defaultdict(lambda: {"units": defaultdict(list)})
    for filed_date, form, (start, end), amounts in filings:
        filing = {
            "start": start,
            "end": end,
            "accn": filed_date + form,
            "form": form,
            "filed": filed_date,
        }
        for tag, millions in amounts.items():
            unit = "shares" if tag == "diluted_shares" else "USD"
            tags[tag]["units"][unit].append({**filing, "val": round(millions * 1e6)})
    return json.dumps(
        {"cik": cik, "entityName": f"Acme {cik}", "facts": {"us-gaap": tags}}
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("company")
    concept_map_lines = "".join(",".join(map(str, row)) + "\n" for row in CONCEPT_MAP)
    files = {
        "ACME.json": make_document(10, COMPANY_FILINGS),
        "ACME__0000000001.json": make_document(1, PREDECESSOR_FILINGS),
        "concept_map.csv": f"source_concept,metric,priority,unit,balance_type\n{concept_map_lines}",
        "company_universe.csv": "ticker,sector\nACME,Tools\n",
        "predecessor_ciks.csv": "cik,ticker,company_name,note\n1,ACME,,\n",
    }
    for name, text in files.items():
        (root / name).write_text(text)
    return str(root)


@pytest.fixture(scope="module")
def built(spark, folder, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    assert run_pipeline(warehouse, folder) == 0
    return warehouse


def run_pipeline(warehouse, input_dir):
    return command(
        warehouse,
        "run",
        "--documents",
        input_dir,
        "--lists",
        input_dir,
        "--run-id",
        "first",
    )


def command(warehouse, *args):
    return main([*args, "--warehouse", warehouse.root])


def test_amendment_creates_new_derived_q4_version(built):
    assert collect_tuples(
        built["q4_derived_versions"], "valid_from", "valid_to", "value"
    ) == [
        (date(2023, 2, 15), date(2023, 7, 1), 33e6),
        (date(2023, 7, 1), None, 27e6),
    ]


@pytest.mark.parametrize("name", ANALYSES)
def test_every_analysis_runs_on_stored_warehouse(built, name):
    assert command(built, "analysis", name, "--rows", "2") == 0


def test_analysis_accepts_parameters_and_preserves_sort_order(built):
    result_df = run_analysis(
        "as_of_lookup", built, rows=4, as_of_date="2022-02-16", ticker="ACME"
    )
    assert [(row.metric, row.value) for row in result_df.collect()] == [
        ("diluted_shares", 10e6),
        ("gross_profit", 40e6),
        ("net_income", 8e6),
        ("net_income", 5e6),
    ]
    with pytest.raises(ValueError, match="choose from as_of_lookup"):
        run_analysis("no_such_report", built)


def test_resumed_run_preserves_exports_and_export_command_replaces_them(built, folder):
    def list_export_files():
        return {
            path
            for name in EXPORTS
            for path in Path(built.export_folder(name)).glob("*.csv")
        }

    initial_files = list_export_files()
    assert run_pipeline(built, folder) == 0
    assert list_export_files() == initial_files
    assert built.table("raw_facts").load_number() == 1

    assert command(built, "export") == 0
    assert (
        initial_files.isdisjoint(list_export_files())
        and len(list_export_files()) == len(initial_files) > 0
    )


def test_calendar_end_defaults_to_latest_load_date(built):
    ((latest_load_date,),) = collect_tuples(
        built.sql("SELECT date(max(loaded_at)) FROM raw_facts")
    )
    assert collect_tuples(built.sql("SELECT max(date_day) FROM Dim_Date;")) == [
        (latest_load_date,)
    ]
    assert command(built, "sql", "SELECT * FROM fundamentals") == 0


def test_discover_tags_searches_input_directory(spark, folder, capsys):
    input_args = ["--documents", folder, "--lists", folder]
    main(["discover-tags", *input_args, "--pattern", "PAY", "--tickers", "acme"])
    assert "payables" in capsys.readouterr().out


def test_query_command_runs_query_by_name(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    parameters = '{"as_of_date": "2019-06-01", "ticker": "HOT"}'
    args = ["--inputs", awkward_dir, "--parameters", parameters, "--save", output_path]
    assert main(["query", "as_of_lookup", *args]) == 0
    assert set(collect_tuples(spark.read.parquet(output_path), "ticker")) == {("HOT",)}
