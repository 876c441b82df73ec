"""Binary classification: train on earlier examples and score later ones."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, when

from factvintage.session import materialize


class ScoringResult(NamedTuple):
    """Scored rows and their evaluation metric, which is None if undefined for those rows."""

    rows: DataFrame
    quality: float | None


def fit_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    is_train: Column,
    is_test: Column,
) -> ScoringResult:
    """Fit a classifier and return the test rows with a ``probability``, and their ROC AUC.

    String and boolean features are categorical. Numeric features should be coarsely rounded:
    identical examples are aggregated into one weighted row, so logistic regression iterates
    over a table whose size does not grow with the data.
    """
    examples = materialize(examples.filter(is_train | is_test))
    is_positive = col(label_col)
    positive_rates = (
        avg(when(split, is_positive.cast("double"))) for split in (is_train, is_test)
    )
    train_rate, test_rate = examples.agg(*positive_rates).first()
    if _has_both_classes(train_rate):
        scored = _predict(
            examples.filter(is_train), examples.filter(is_test), feature_cols, label_col
        )
    else:
        scored = examples.filter(is_test).withColumn(
            "probability", lit(train_rate or 0.0)
        )
    scored = materialize(scored)
    if not _has_both_classes(test_rate):
        return ScoringResult(scored, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    labelled = scored.withColumn("label", is_positive.cast("double"))
    return ScoringResult(scored, evaluator.evaluate(labelled))


def _has_both_classes(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1


def _predict(
    train: DataFrame, test: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=1024
    )
    weighted_examples = train.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    estimator = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=25, tol=1e-4
    )
    model = estimator.fit(hasher.transform(materialize(weighted_examples)))
    predictions = model.transform(hasher.transform(test))
    return predictions.select(
        *test.columns, vector_to_array("probability")[1].alias("probability")
    )
