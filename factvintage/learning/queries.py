"""Entry points for running each statistical model on a directory of input tables.

Holdout evaluation metrics are logged and upserted into the ``model_quality`` table of the
warehouse at ``output``, which defaults to a scratch directory.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from factvintage.learning import peers, persistence, revision_risk, tag_suggestions
from factvintage.models import screen
from factvintage.models.lineage import Lineage
from factvintage.settings import DEFAULTS, Settings
from factvintage.sources.commits import new_label
from factvintage.sources.inputs import Inputs
from factvintage.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def restatement_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2019, 1, 1),
    test_from: date = date(2021, 1, 1),
    test_until: date = date(2022, 12, 31),
    output: str | None = None,
) -> DataFrame:
    """Predict, as of its first filing, whether a fact will be restated within two years."""
    versions = Lineage.read(spark, data_dir).fact_versions
    predictions, auc = revision_risk.predict_restatement_risk(
        versions, train_before, (test_from, test_until)
    )
    _save_model_quality(
        Warehouse(spark, output), "restatement_risk_model", "area_under_roc", auc
    )
    return predictions


def scale_error_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2020, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Detect likely scale errors as of the filing date, before any correction is filed."""
    versions = Lineage.read(spark, data_dir).fact_versions
    predictions, auc = revision_risk.predict_scale_errors(versions, train_before)
    _save_model_quality(
        Warehouse(spark, output), "scale_error_model", "area_under_roc", auc
    )
    return predictions


def tag_metric_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest metrics for unmapped tags for manual review, without modifying the concept map."""
    inputs = Inputs(spark, data_dir)
    staged_facts = Lineage.of(inputs).staged_facts
    suggestions, accuracy = tag_suggestions.suggest_metrics(
        staged_facts, inputs["concept_map"]
    )
    _save_model_quality(
        Warehouse(spark, output), "tag_metric_suggestions", "accuracy", accuracy
    )
    return suggestions


def peer_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 8, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the companies in the latest screen by margins and accruals."""
    spans = screen.clip_to_last_month(
        Lineage.read(spark, data_dir, settings).screen_spans, settings
    )
    return peers.cluster_peers(screen.monthly_scores(spans, settings), clusters)


def earnings_persistence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate per sector how cash earnings and accruals persist into next year's ROA."""
    inputs = Inputs(spark, data_dir)
    spans = Lineage.of(inputs, settings).screen_spans
    eligible_spans = spans.filter(col("valid_from") <= settings.calendar_end)
    examples = persistence.build_yearly_examples(eligible_spans)
    return persistence.fit_by_sector(
        screen.with_sector(examples, inputs["company_universe"])
    )


def _save_model_quality(
    warehouse: Warehouse, model: str, measure: str, value: float | None
) -> None:
    log.info("%s: %s %s", model, measure, value)
    row = warehouse.spark.range(1).select(
        lit(model), lit(measure), lit(value).cast("double")
    )
    warehouse.table("model_quality").upsert(
        row.toDF("model", "measure", "value"), new_label()
    )
