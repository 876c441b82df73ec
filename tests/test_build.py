"""Tests for stopping and resuming a full build, and for its data quality gates."""

from pathlib import Path

import pytest

from factvintage.plans.build import BuildOptions, build_warehouse
from factvintage.settings import Settings
from tests.builders import make_annual_report, make_fact

FACTS = [*make_annual_report(2022, revenue=9, total_assets=20), make_fact(None)]


def count_writes(warehouse, table_name):
    return len(list(Path(warehouse.table(table_name).location).glob("*/_SUCCESS")))


def test_resume_requires_same_run_id_and_settings():
    label = BuildOptions(run_id="nightly").label
    assert label == BuildOptions(run_id="nightly").label
    assert label != BuildOptions(Settings(tolerance=0.01), run_id="nightly").label
    assert BuildOptions().label != BuildOptions().label
