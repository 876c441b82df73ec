"""Tests that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from factvintage.analyses import queries
from factvintage.models.screen import SCREEN_RATIOS
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_first_two_columns(rows):
    return {tuple(row[:2]): row[2:] for row in rows}


def query_exact_results(query, input_dir):
    return index_by_first_two_columns(
        tuple(row.values()) for row in run_sql(query, input_dir).to_pylist()
    )


def assert_ranks_within(estimates_df, populations, quantiles, relative_error):
    actual = index_by_first_two_columns(estimates_df.collect())
    assert actual.keys() == populations.keys()
    for group, (count, *estimates) in actual.items():
        values = sorted(populations[group][0])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = relative_error * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_tag_usage_matches_exact_counts_within_tolerance(spark, folder):
    query = """
        SELECT
            concept, r.unit, count(metric) > 0 AS is_mapped, count(*) AS reported,
            count(DISTINCT ticker) AS companies, count(DISTINCT accession_number) AS filings
        FROM raw_facts r LEFT JOIN concept_map m ON source_concept = concept AND m.unit = r.unit
        GROUP BY ALL
    """
    expected = query_exact_results(query, folder)
    actual = index_by_first_two_columns(
        queries.approx_tag_usage(spark, folder).collect()
    )
    assert actual.keys() == expected.keys()
    for tag, stats in actual.items():
        assert stats[:2] == expected[tag][:2]
        assert stats[2:] == pytest.approx(expected[tag][2:], rel=0.05, abs=2)
