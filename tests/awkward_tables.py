"""A full set of small, synthetic input tables with a high density of edge cases.

Values are drawn from small pools, so duplicates, ties and boundary values occur frequently.
"""

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import CONCEPT_MAP, make_arrow_table, day, make_fact

NAN, INFINITY = float("nan"), float("inf")

# Ticker, CIK and number of repeat filings per period for each filer.
_FILERS = (
    ("HOT", 1, 9),
    ("CLASS.A", 20, 1),
    ("CLASS.B", 20, 1),
    ("HEIR", 30, 1),
    ("HEIR", 31, 1),
    ("ORPHAN", 40, 1),
    ("ORPHAN", 41, 1),
    ("ＷＩＤＥ", 50, 1),
    ("𝐁OLD", 50, 1),
    ("QUIET", 60, 1),
)
# The feed adds a share class that moves to another CIK, a first successor CIK and a new filer.
_FEED_FILERS = (("HOT", 1, 2), ("CLASS.A", 19, 1), ("ORPHAN", 42, 1), ("NEW", 70, 1))

_VALUE_MULTIPLIERS = (1,) * 14 + (
    1.00006,
    0.99993,
    1.0002,
    1.1,
    0.7,
    2,
    1000,
    0.001,
    0,
    -1,
)
_DIRTY_OVERRIDES = (
    {"value": None},
    {"value": NAN},
    {"value": -INFINITY},
    {"accession_number": None},
    {"accession_number": ""},
    {"form": "10-KT"},
    {"form": "10-k"},
    {"period_end": "2021-02-29"},
    {"period_end": "2021-1-5"},
    {"period_start": ""},
    {"period_start": "2030-01-01"},
    {"filed_date": None},
    {"filed_date": "2022-03-01 "},
    {"filed_date": "2022-03-1T"},
    {"unit": "EUR"},
)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every input table to ``<output_dir>/<name>.parquet``."""
    rng = random.Random(seed)
    raw_facts = _generate_facts(rng, _FILERS, range(2018, 2024))
    raw_facts += [
        make_fact(
            5e6, "2024-12-31", ticker="QUIET", cik=f"{60:010d}", concept="net_income"
        )
    ]
    raw_facts += _generate_refilings(rng, len(raw_facts) // 2)
    feed = _generate_facts(rng, _FEED_FILERS, range(2022, 2026)) + rng.sample(
        raw_facts, 200
    )
    feed = [row for row in feed if row["ticker"] != "QUIET"]
    feed += [make_fact(None, ticker="HEIR", cik=f"{29:010d}")]
    load_times = [
        datetime(2025, 1, 5, 23, 30) + timedelta(hours=hours) for hours in (0, 1, 5000)
    ]
    document_facts = _generate_facts(
        rng, _FILERS[2:5] + _FEED_FILERS[3:], range(2022, 2024)
    )
    tables = {
        "raw_facts": raw_facts,
        "fact_feed": [{**row, "loaded_at": rng.choice(load_times)} for row in feed],
        "filer_documents": _generate_documents(document_facts),
        "concept_map": CONCEPT_MAP,
        "concept_map_drafts": _generate_drafts(),
        "company_universe": [
            ("HOT", "Trusts"),
            ("HEIR", "Trusts"),
            ("ORPHAN", None),
            ("IDLE", ""),
        ],
        "predecessor_ciks": [
            ("30", "HEIR"),
            ("0000000030", "HEIR"),
            ("40", "ORPHAN"),
            ("041", "ORPHAN"),
            ("31", "HOT"),
            ("1", "HOT"),
            ("80", "LOOP.A"),
            ("81", "LOOP.B"),
            ("123456789012", "LOOP.A"),
            ("90", None),
        ],
        "ticker_directory": [
            (1, 99, "HEIR"),
            (2, 31, "HEIR"),
            (3, 1, "HOT"),
            (4, 81, "LOOP.A"),
            (5, 80, "LOOP.B"),
            (6, 61, "QUIET"),
            (7, 99, "0000000020"),
        ],
        "lookup_requests": _generate_requests(rng, raw_facts),
        "imported_versions": _generate_imported_versions(rng),
        "stock_splits": [
            (ticker, date(year, 3, 31), ratio)
            for ticker in ("HOT", "HEIR")
            for year in (2020, 2022)
            for ratio in rng.choices((2.0, 2.0, 1.1, 0.0, None, NAN, INFINITY), k=4)
        ],
        "events": _generate_events(rng),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _generate_facts(rng: random.Random, filers: tuple, years: range) -> list[dict]:
    rows = []
    for ticker, cik, repeats in filers:
        for year in years:
            for start, end, form in _generate_periods(rng, year) * (repeats + 1):
                lag_days = rng.choice(
                    (31, 59, 60, 60, 90, 181, 425, rng.randrange(30, 800))
                )
                filing = {
                    "ticker": ticker,
                    "cik": f"{cik:010d}",
                    "entity_name": rng.choice(
                        (None, "", 'Zeta "Z", Inc. ', "Ünïon\\\nCo")
                    ),
                    "accession_number": f"{end}-{lag_days}-{rng.randrange(9, 12)}",
                    "form": rng.choice((form, form, form, f"{form}/A", "10-Q")),
                    "filed_date": str(
                        date.fromisoformat(end) + timedelta(days=lag_days)
                    ),
                    "period_end": end,
                }
                rows += _generate_filing(rng, filing, start)
    rng.shuffle(rows)
    return rows


def _generate_refilings(rng: random.Random, count: int) -> list[dict]:
    """Generate refilings of a single fact, with many tied filing dates and duplicates."""
    return [
        make_fact(
            3e7 * rng.choice(_VALUE_MULTIPLIERS),
            str(day(1120 + rng.choice((0, rng.randrange(300))))),
            ticker="HOT",
            cik=f"{1:010d}",
            concept=rng.choice(("revenue", "sales")),
            accession_number=f"refiling-{rng.choice((0, i, i))}",
        )
        for i in range(count)
    ]


def _generate_periods(rng: random.Random, year: int) -> list[tuple[str, str, str]]:
    base_spans = [
        ("01-01", "12-31"),
        ("01-01", "09-30"),
        ("01-01", "03-31"),
        ("04-01", "06-30"),
    ]
    optional_spans = [
        ("07-01", "09-30"),
        ("01-01", "06-30"),
        ("10-01", "12-31"),
        ("01-02", "12-31"),
        ("01-02", "09-30"),
    ]
    spans = base_spans + [span for span in optional_spans if rng.random() < 0.45]
    periods = [
        (f"{year}-{a}", f"{year}-{b}", "10-K" if b == "12-31" else "10-Q")
        for a, b in spans
    ]
    if rng.random() < 0.2:
        periods.append(
            (f"{year - 1}-07-01", f"{year}-06-30", rng.choice(("10-Q", "10-K")))
        )
    return periods


def _generate_filing(rng: random.Random, filing: dict, start: str) -> list[dict]:
    end = filing["period_end"]
    months = round((date.fromisoformat(end) - date.fromisoformat(start)).days / 30.4)
    unmapped = [
        (tag, "revenue", 0, "USD", "duration") for tag in ("Takings", "BadDebts")
    ]
    rows = []
    for tag, metric, _, unit, balance_type in CONCEPT_MAP + unmapped:
        is_core_metric = metric in ("revenue", "net_income", "total_assets")
        if rng.random() > (0.8 if is_core_metric or months == 12 else 0.03):
            continue
        base_value = random.Random(f"{filing['cik']}{metric}{end[:4]}").choice(
            (1e6, 2e6, 2.5e6, 8e7)
        )
        is_flow = balance_type == "duration"
        value = (
            base_value * (months if is_flow else 100) * rng.choice(_VALUE_MULTIPLIERS)
        )
        period_start = start if is_flow else None
        row = make_fact(
            value, concept=tag, unit=unit, period_start=period_start, **filing
        )
        rows.append(
            {**row, **rng.choice(_DIRTY_OVERRIDES)} if rng.random() < 0.04 else row
        )
        if tag == "revenue":
            rows.append({**row, "concept": "revenue_as_shown"})
        if rng.random() < 0.1:
            overrides = rng.choice(
                ({}, {"value": 7.0}, {"form": "10-K"}, {"filed_date": end})
            )
            rows.append({**row, **overrides, "frame": rng.choice((None, "", "CY"))})
    return rows


def _generate_documents(facts: list[dict]) -> list[tuple]:
    concepts = defaultdict(lambda: defaultdict(lambda: {"units": defaultdict(list)}))
    for row in facts:
        entry = {
            "start": row["period_start"],
            "end": row["period_end"],
            "val": None if row["value"] in (NAN, -INFINITY) else row["value"],
            "accn": row["accession_number"],
            "form": row["form"],
            "filed": row["filed_date"],
        }
        concepts[row["ticker"], row["cik"]][row["concept"]]["units"][
            row["unit"]
        ].append(entry)
    bodies = {
        "CUT.json": '{"cik": 5, "facts": {',
        "HOT.json": "",
        "IDLE.json.tmp": "{}",
    }
    for (ticker, cik), tags in concepts.items():
        name = f"{ticker}__{cik}.json" if int(cik) == 30 else f"{ticker}.json"
        bodies[name] = json.dumps(
            {"facts": {"us-gaap": tags}, "cik": int(cik)}, indent=1
        )
    return [(name, body, datetime(2026, 7, 1, 23)) for name, body in bodies.items()]


def _generate_drafts() -> list[tuple]:
    edge_case_mappings = [
        ("sales", "revenue", 1, "USD", "duration"),
        ("sales", "revenue", 5, "USD", "instant"),
        ("Takings", "revenue", 1, "USD", None),
        ("sales", "gross_profit", 1, "USD", "duration"),
        ("BadDebts", "write_offs", 1, "USD", "duration"),
        ("capex", "capex", None, "USD", "duration"),
    ]
    drafts = {
        "same": CONCEPT_MAP,
        "hasty": edge_case_mappings,
        "blank": [(None,) * 5] * 2,
    }
    return [(draft, *row) for draft, rows in drafts.items() for row in rows]


def _generate_requests(rng: random.Random, raw_facts: list[dict]) -> list[tuple]:
    return [
        (
            request_id,
            rng.choice((row["ticker"],) * 9 + ("hot", None)),
            rng.choice(("revenue", "revenue", "net_income", "total_assets", None)),
            rng.choice(("annual", "annual", "quarter", "quarter", "instant", None)),
            rng.choice((None, date(rng.randrange(2018, 2023), 12, 31))),
            rng.choice(
                (day(rng.randrange(-400, 1900)), date(2023, 3, 1), day(60), None)
            ),
        )
        for request_id, row in enumerate(rng.sample(raw_facts, 3000))
    ]


def _generate_imported_versions(rng: random.Random) -> list[tuple]:
    dates = [None, *map(day, range(6))]
    return [
        (
            row_id,
            rng.choice(("hot", f"fact-{rng.randrange(40)}")),
            rng.choice((None, 1, 2, 3)),
            rng.choice((None, "", "OLD")),
            rng.choice((None, "revenue", "Revenue")),
            rng.choice((None, "annual", "", "yearly")),
            None,
            rng.choice((None, NAN, INFINITY, 0.0, -0.0, 100.0, 100.005, 101.0)),
            rng.choice(dates),
            rng.choice(dates),
            rng.choice((None, True, False)),
        )
        for row_id in rng.sample(range(1000), 300)
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 1, 1)
    return [
        (
            rng.randrange(60),
            (
                None
                if rng.random() < 0.05
                else start + timedelta(hours=rng.randrange(480))
            ),
            rng.choice((None, 1, 1, 2)),
            rng.choice((None, "view", "View")),
            rng.choice((None, NAN, INFINITY, 0.0, 9.0, 10.0, 10.5, 20.0)),
        )
        for _ in range(600)
    ]
