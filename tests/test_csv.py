import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from factvintage.models.lineage import Lineage
from factvintage.plans import exports
from factvintage.plans.build import load_reference_lists
from factvintage.session import materialize
from tests.builders import make_annual_report, make_inputs, collect_tuples

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "007",
        " padded ",
        "\ttab\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '" "',
        '",',
    ),
    *("\\", 'back\\"slash\\', "\\N", "null", "#hash", "Ünï 𝐁 漢", "﻿mark", "nul\0byte"),
    *(
        "\n",
        "two\nlines",
        "\r",
        "old\rmac",
        "windows\r\nlines",
        "ends\r",
        "\n\nblank\n\n",
    ),
)


def write_reference_lists(directory, **overrides):
    files = {
        "concept_map": "metric,source_concept,priority,unit,balance_type\nrevenue,Sales,1,USD,\n",
        "company_universe": 'ticker,sector\r\nACME,Tools\r\n"",""\r\n',
        "predecessor_ciks": 'ticker,cik,company_name,note\nACME,0042,,"one, ""two""\nthree"\n',
        **overrides,
    }
    for name, text in files.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def test_reference_list_columns_map_to_schema_by_header_name(tmp_path, warehouse):
    assert load_reference_lists(write_reference_lists(tmp_path), warehouse).passed
    assert collect_tuples(warehouse["concept_map"]) == [
        ("Sales", "revenue", 1, "USD", None)
    ]
    assert collect_tuples(warehouse["company_universe"]) == [
        ("", None),
        ("ACME", "Tools"),
    ]
    assert collect_tuples(warehouse["predecessor_ciks"]) == [
        ("0042", "ACME", None, 'one, "two"\nthree')
    ]


def test_null_and_duplicate_keys_fail_validation_and_preserve_existing_table(
    tmp_path, warehouse
):
    load_reference_lists(write_reference_lists(tmp_path), warehouse)
    input_dir = write_reference_lists(
        tmp_path, company_universe="ticker,sector\nA,x\nA,y\n,z\n"
    )
    result = load_reference_lists(input_dir, warehouse)
    assert result.failed_tables == {"company_universe"}
    assert collect_tuples(warehouse["company_universe"]) == [
        ("", None),
        ("ACME", "Tools"),
    ]
    assert collect_tuples(warehouse["test_violations"], "rule", "found") == [
        ("not_null", '{"sector":"z"}'),
        ("unique", '{"ticker":"A","count":2}'),
    ]


def test_rejects_invalid_headers_and_types(tmp_path, warehouse):
    with pytest.raises(ValueError, match="expected"):
        load_reference_lists(
            write_reference_lists(tmp_path, company_universe="symbol,sector\n"),
            warehouse,
        )
    malformed_csv = (
        "source_concept,metric,priority,unit,balance_type\nSales,revenue,first,USD,\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        load_reference_lists(
            write_reference_lists(tmp_path, concept_map=malformed_csv), warehouse
        )


def test_export_writes_header_and_sorted_rows_and_overwrites_previous_output(
    spark, warehouse
):
    facts = [
        {**row, "ticker": ticker, "cik": ticker, "entity_name": f'{ticker}, "Inc"'}
        for ticker, cash_flow in (("A", -1.0), ("C", 1.0), ("B", 1.0))
        for row in make_annual_report(
            2022, revenue=1.005e9, operating_cash_flow=cash_flow
        )
    ]
    screen_df = exports.screen_latest(
        materialize(Lineage.of(make_inputs(spark, facts)).screening_monthly)
    )
    exports.publish(screen_df.limit(1), warehouse, "screen_latest")
    assert exports.publish(screen_df, warehouse, "screen_latest").rows == 3
    part_files = sorted(
        Path(warehouse.root, "exports", "screen_latest.csv").glob("*.csv")
    )
    records = [
        record
        for path in part_files
        for record in csv.DictReader(path.read_text().splitlines())
    ]
    assert ", ".join(records[0]) == (
        "Ticker, Company, Sector, As Of Date, Fiscal Year End, F-Score, Signals Available, "
        "Complete Score, Gross Margin, Operating Margin, Net Margin, FCF Margin, Accruals Ratio, "
        "Total Debt ($B), Debt Source, Debt to Equity, Revenue ($B), Net Income Basis"
    )
    assert [record["Company"] for record in records] == [
        'B, "Inc"',
        'C, "Inc"',
        'A, "Inc"',
    ]
    exported_values = {
        (record["Sector"], record["Revenue ($B)"], record["Net Margin"])
        for record in records
    }
    assert exported_values == {("Unassigned", "1.01", "")}
