"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input directory. All but the last
return the ``documents`` schema. Each result is materialized to shared storage before the next
stage reads it, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from factvintage.llm import language, lines, mixing, packing, simhash
from factvintage.llm.queries import (
    MIN_REPEATED_LINES,
    SOURCE_WEIGHTS,
    is_holdout,
    read_table,
    tokenizer_file,
)
from factvintage.llm.tables import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train models on the labelled languages and drop documents that clearly match none of them."""
    models = language.train_language_models(docs.filter(~is_holdout()))
    return language.filter_by_language(docs, models)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines. Documents left empty are deduplicated by the next stage."""
    deduplicated = lines.remove_repeated_lines(docs, MIN_REPEATED_LINES, report=False)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, returning documents in mix order."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each segment with its token ids and their CRC32."""
    return packing.pack_documents(docs, tokenizer_file()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
