"""Tests for JSON document ingestion. All document bodies, valid or malformed, are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col
from factvintage.crosscheck import render_sql
from factvintage.sources.ingestion import load_documents, refresh_registrants
from factvintage.sources.queries import download_plan, ingest_company_facts
from tests.builders import CONCEPT_MAP, make_fact, make_df, collect_tuples
from tests.comparison import assert_same_rows, run_sql

ENTRY = {
    "end": "2022-12-31",
    "val": 5,
    "accn": "a",
    "form": "10-K",
    "filed": "2023-02-01",
}


def make_document_body(
    *entries, cik=7, concept="revenue", unit="USD", taxonomy="us-gaap"
):
    return json.dumps(
        {"cik": cik, "facts": {taxonomy: {concept: {"units": {unit: entries}}}}}
    )


@pytest.fixture
def concept_map(spark):
    return make_df(spark, "concept_map", CONCEPT_MAP)


def test_ingested_rows_match_sql_and_share_load_timestamp(strained, sample_dir):
    ingested_df = ingest_company_facts(strained, sample_dir)
    expected = run_sql(render_sql("flattened_documents"), sample_dir)
    assert_same_rows(
        ingested_df.drop("loaded_at"), expected.drop_columns(["file_name", "loaded_at"])
    )
    [(loaded_at,)] = collect_tuples(ingested_df.select("loaded_at").distinct())
    assert (
        timedelta(0)
        <= datetime.now(UTC) - loaded_at.replace(tzinfo=UTC)
        < timedelta(minutes=30)
    )


def test_refresh_replaces_only_registrants_with_new_rows(spark, warehouse, concept_map):
    existing_facts = [
        make_fact(ticker=ticker)
        for ticker in ("ACME", "ACME", "ACME", "BROKEN", "BARE")
    ]
    warehouse.table("raw_facts").replace(make_df(spark, "raw_facts", existing_facts))
    bodies = {
        "ACME": make_document_body(ENTRY, cik=10),
        "NEW": make_document_body(ENTRY),
        "BROKEN": "{",
        "BARE": make_document_body(cik=10),
    }
    documents_df = make_df(
        spark,
        "filer_documents",
        [(f"{ticker}.json", body) for ticker, body in bodies.items()],
    )
    for _ in range(2):
        actions_df = refresh_registrants(documents_df, concept_map, warehouse, "july")
        assert collect_tuples(actions_df.drop("cik")) == [
            ("ACME", "replaced", 3, 1),
            ("BARE", "kept", 1, 1),
            ("BROKEN", "kept", 1, 1),
            ("NEW", "added", 0, 1),
        ]
    assert collect_tuples(warehouse["unreadable_documents"], "file_name") == [
        ("BROKEN.json",)
    ]
    refreshed_df = warehouse["raw_facts"].drop("loaded_at")
    refresh_registrants(documents_df, concept_map, warehouse, "august")
    assert_same_rows(warehouse["raw_facts"].drop("loaded_at"), refreshed_df)


def test_forced_download_bypasses_cache(spark, awkward_dir):
    is_cached = col("action") == "cached"
    assert not download_plan(spark, awkward_dir).filter(is_cached).isEmpty()
    assert download_plan(spark, awkward_dir, refresh=True).filter(is_cached).isEmpty()
