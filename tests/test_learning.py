"""Tests for the statistical models and their quality on held-out data."""

from datetime import date

import numpy as np
import pytest

from factvintage.learning import queries
from factvintage.learning.peers import PEER_RATIOS, cluster_peers
from factvintage.learning.persistence import fit_by_sector
from factvintage.learning.revision_risk import (
    predict_restatement_risk,
    predict_scale_errors,
)
from factvintage.learning.tag_suggestions import suggest_metrics
from factvintage.models.lineage import Lineage
from factvintage.session import materialize
from tests.builders import make_fact, make_df, make_inputs, collect_tuples

TRAIN_BEFORE = date(2019, 1, 1)
TEST_PERIOD = (date(2021, 1, 1), date(2022, 12, 31))


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Lineage.read(spark, sample_dir)


@pytest.fixture(scope="module")
def versions(sample):
    return materialize(sample.fact_versions)


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_restatement_risk_meets_auc_threshold_without_lookahead_bias(versions):
    predictions_df, auc = predict_restatement_risk(versions, TRAIN_BEFORE, TEST_PERIOD)
    scored_pdf = predictions_df.toPandas().set_index("fact_key")
    expected_df = versions.where(
        "version_number = 1 AND year(first_filed_date) IN (2021, 2022)"
    )
    assert (
        len(scored_pdf) == expected_df.count() and scored_pdf.risk.between(0, 1).all()
    )
    assert auc == pytest.approx(
        area_under_curve(scored_pdf.restated, scored_pdf.risk), abs=0.005
    )
    assert auc >= 0.7

    as_of_df = versions.where("first_filed_date < '2021-07-01'")
    as_of_scored_pdf = predict_restatement_risk(
        as_of_df, TRAIN_BEFORE, TEST_PERIOD
    ).rows.toPandas()
    assert np.allclose(
        as_of_scored_pdf.risk, scored_pdf.risk[as_of_scored_pdf.fact_key], atol=1e-6
    )


def test_scale_errors_are_detected_without_lookahead_bias(versions):
    predictions_df, auc = predict_scale_errors(versions, date(2020, 1, 1))
    scored_pdf = predictions_df.toPandas().set_index("version_id")
    assert (
        len(scored_pdf)
        == versions.where("value <> 0 AND year(first_filed_date) >= 2020").count()
    )
    assert (
        min(auc, area_under_curve(scored_pdf.is_scale_error, scored_pdf.suspicion))
        >= 0.9
    )

    as_of_df = versions.where("first_filed_date < '2021-07-01'")
    as_of_scored_pdf = predict_scale_errors(as_of_df, date(2020, 1, 1)).rows.toPandas()
    assert np.allclose(
        as_of_scored_pdf.suspicion,
        scored_pdf.suspicion[as_of_scored_pdf.version_id],
        atol=1e-6,
    )


@pytest.mark.parametrize(
    "training", [[], [make_fact(filed_date="2015-02-01", concept="capex")]]
)
def test_risk_is_constant_when_training_data_lacks_a_class(spark, training):
    versions_df = Lineage.of(
        make_inputs(spark, [*training, make_fact(filed_date="2021-03-01")])
    ).fact_versions
    predictions_df, auc = predict_restatement_risk(
        versions_df, TRAIN_BEFORE, TEST_PERIOD
    )
    assert (collect_tuples(predictions_df, "restated", "risk"), auc) == (
        [(False, 0.0)],
        None,
    )


def test_metric_suggestions_meet_accuracy_threshold_on_held_out_series(sample):
    suggestions_df, accuracy = suggest_metrics(sample.staged_facts, sample.concept_map)
    suggestions_pdf = suggestions_df.toPandas()
    held_out_pdf = suggestions_pdf.dropna(subset="mapped_metric")
    assert len(suggestions_pdf) > len(held_out_pdf) >= 200
    assert accuracy == pytest.approx(
        (held_out_pdf.mapped_metric == held_out_pdf.suggested_metric).mean()
    )
    assert accuracy >= 0.6 and suggestions_pdf.confidence.between(0, 1).all()


@pytest.mark.parametrize(
    "training, suggestion", [([], None), ([make_fact()], "revenue")]
)
def test_metric_suggestions_handle_empty_or_minimal_training_data(
    spark, training, suggestion
):
    lineage = Lineage.of(
        make_inputs(spark, [*training, make_fact(0.0, concept="Unmapped", unit="pure")])
    )
    suggestions_df, _ = suggest_metrics(lineage.staged_facts, lineage.concept_map)
    assert collect_tuples(suggestions_df, "concept", "suggested_metric") == [
        ("Unmapped", suggestion)
    ]


def test_peer_clusters_have_low_within_cluster_variance(sample):
    month_df = materialize(sample.monthly_scores.where("as_of_date = '2024-12-31'"))
    ratios_pdf = (
        month_df.select("cik", *PEER_RATIOS).toPandas().dropna().set_index("cik")
    )
    points = ratios_pdf.rank(method="max", pct=True)
    clusters_pdf = (
        cluster_peers(month_df, 8).toPandas().set_index("cik").loc[points.index]
    )
    centroid_offsets = points - points.groupby(clusters_pdf.cluster_id).transform(
        "mean"
    )
    assert np.allclose(clusters_pdf.distance, np.linalg.norm(centroid_offsets, axis=1))
    assert clusters_pdf.cluster_id.between(0, 7).all()
    assert (clusters_pdf.distance**2).sum() <= 0.3 * (
        (points - points.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("companies", [0, 1, 3])
def test_identical_points_share_a_cluster(spark, companies):
    schema = ", ".join(
        ["cik string, ticker string", *(f"{name} double" for name in PEER_RATIOS)]
    )
    rows = [(str(cik), "SAME", 0.1, 0.2, 0.3, 0.4) for cik in range(companies)]
    rows.append(("9", "INCOMPLETE", 0.1))
    actual = collect_tuples(
        cluster_peers(make_df(spark, schema, rows), 8), "cluster_id", "distance"
    )
    assert actual == [(0, 0.0)] * companies


def test_persistence_coefficients_match_least_squares_or_are_null(spark):
    points = np.random.default_rng(1).uniform(-1, 1, (12, 3))
    points_by_sector = {
        "fitted": points,
        "too few": points[:9],
        "collinear": [(cash, 0.1 - cash / 3, target) for cash, _, target in points],
        "constant": [(0.1, accrual, target) for _, accrual, target in points],
    }
    rows = [
        (sector, *point)
        for sector, sector_points in points_by_sector.items()
        for point in sector_points
    ]
    training_df = make_df(
        spark, "sector string, cash double, accrual double, target double", rows
    )
    coefficients = {row.sector: row[2:] for row in fit_by_sector(training_df).collect()}
    design_matrix = np.column_stack([np.ones(len(points)), points[:, :2]])
    assert np.allclose(
        coefficients.pop("fitted"), np.linalg.lstsq(design_matrix, points[:, 2])[0]
    )
    assert set(coefficients.values()) == {(None, None, None)}


def test_builtin_models_store_quality_metrics(spark, sample_dir, warehouse):
    thresholds = {
        "restatement_risk_model": 0.65,
        "scale_error_model": 0.75,
        "tag_metric_suggestions": 0.5,
    }
    for name in thresholds:
        assert not getattr(queries, name)(
            spark, sample_dir, output=warehouse.root
        ).isEmpty()
    scores = dict(collect_tuples(warehouse["model_quality"], "model", "value"))
    assert {
        name for name, threshold in thresholds.items() if scores[name] >= threshold
    } == thresholds.keys()
    assert (
        len(set(collect_tuples(queries.peer_clusters(spark, sample_dir), "cluster_id")))
        == 8
    )
