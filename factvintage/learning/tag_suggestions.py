"""Classification of tags into metrics using only their reported values."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_set,
    count,
    count_if,
    lit,
    md5,
    rank,
    sort_array,
    substring,
    when,
)

from factvintage.functions.periods import QUARTER_DAYS, is_duration_in_range
from factvintage.learning.binary import ScoringResult
from factvintage.learning.revision_risk import annualized_log_magnitude
from factvintage.session import materialize

_SERIES_KEY = ("cik", "concept", "unit")

# Hold out 25% of companies: those whose hashed cik starts with one of these hex digits.
_HOLDOUT_DIGITS = ("c", "d", "e", "f")


def suggest_metrics(staged_facts: DataFrame, concept_map: DataFrame) -> ScoringResult:
    """Predict ``suggested_metric`` and ``confidence`` for each company's unmapped and holdout tags.

    The result's ``quality`` is the accuracy on the mapped series in the holdout set.
    """
    mappings = concept_map.select("source_concept", "unit", "metric")
    features = _build_series_features(staged_facts)
    series = materialize(
        features.join(
            mappings.toDF("concept", "unit", "mapped_metric"),
            ["concept", "unit"],
            "left",
        )
    )
    is_holdout = substring(md5("cik"), 1, 1).isin(*_HOLDOUT_DIGITS)
    is_train = col("mapped_metric").isNotNull() & ~is_holdout
    feature_cols = [name for name in features.columns if name not in _SERIES_KEY]
    suggestions = materialize(
        _classify(
            series.filter(is_train), series.filter(~is_train), feature_cols
        ).select(*_SERIES_KEY, "mapped_metric", "suggested_metric", "confidence")
    )
    is_correct = (col("suggested_metric") == col("mapped_metric")).cast("double")
    return ScoringResult(suggestions, suggestions.agg(avg(is_correct)).first()[0])


def _build_series_features(staged_facts: DataFrame) -> DataFrame:
    """Build per-series features from period types, signs and relative size within the company."""

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    size = col("size")
    is_money = col("unit") == "USD"
    series = staged_facts.groupBy(*_SERIES_KEY).agg(
        count("*").alias("values"),
        avg(annualized_log_magnitude(is_money)).alias("size"),
        fraction_where(col("period_start").isNull()).alias("instants"),
        fraction_where(is_duration_in_range(QUARTER_DAYS)).alias("quarters"),
        fraction_where(col("value") < 0).alias("negatives"),
    )
    is_balance = col("instants") > 0.5
    company_window = Window.partitionBy("cik")
    rank_window = Window.partitionBy("cik", "unit", is_balance).orderBy(size.desc())
    derived_features = {
        "is_money": is_money.cast("double"),
        "is_count": (col("unit") == "shares").cast("double"),
        "regularity": col("values") / F.max("values").over(company_window),
        "to_largest_balance": size
        - F.max(when(is_money & is_balance, size)).over(company_window),
        "to_largest_flow": size
        - F.max(when(is_money & ~is_balance, size)).over(company_window),
        "size_rank": rank().over(rank_window).cast("double"),
    }
    return series.withColumns(derived_features).drop("values", "size").fillna(0.0)


def _classify(train: DataFrame, test: DataFrame, feature_cols: list[str]) -> DataFrame:
    metrics = train.agg(sort_array(collect_set("mapped_metric"))).first()[0]
    if not metrics:
        null_value = lit(None)
        return test.withColumns(
            {
                "suggested_metric": null_value.cast("string"),
                "confidence": null_value.cast("double"),
            }
        )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    indexer = StringIndexerModel.from_labels(
        metrics, "mapped_metric", "label", handleInvalid="keep"
    )
    estimator = RandomForestClassifier(
        numTrees=16, maxDepth=9, minInstancesPerNode=2, seed=1
    )
    model = estimator.fit(assembler.transform(indexer.transform(train)))
    return model.transform(assembler.transform(test)).withColumns(
        {
            "suggested_metric": lit(metrics)[col("prediction").cast("int")],
            "confidence": array_max(vector_to_array("probability")),
        }
    )
