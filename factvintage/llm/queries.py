"""Corpus operators with their production settings, applied to a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    struct,
)

from factvintage.llm import (
    embeddings,
    language,
    lines,
    mixing,
    packing,
    simhash,
    urls,
    wrappers,
)
from factvintage.llm.substrings import remove_repeated_passages

# Weights are assigned cyclically to the sources, sorted in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

# Boilerplate is usually a single short line surrounded by unique lines.
MIN_REPEATED_LINES = 1

URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)
# Keywords that label a URL as bad when no rule matches it.
SUSPECT_URL_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the byte-level BPE vocabulary. The directory defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def is_holdout() -> Column:
    """Flag a fixed third of the documents for language model evaluation, including null ids."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1, lit(True)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate component."""
    components = simhash.find_simhash_components(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the removal of 50-word passages found in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        keep_layout=False,
    )
    checksum = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", checksum, "removed_spans"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = lines.remove_repeated_lines(docs, MIN_REPEATED_LINES)
    n_removed = array_size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage when sources are mixed with the production weights."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed 1,024-token sequences."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, based on a rule or on its path template."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    verdicts = urls.filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        rules.toDF("verdict", "host", "path"),
        urls.contains_any_word("url", SUSPECT_URL_WORDS),
    )
    return verdicts.drop("url")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label edges at a cosine threshold of 0.93, and its component."""
    return embeddings.find_embedding_components(
        read_table(spark, data_dir, "embeddings")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = wrappers.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    models = language.train_language_models(docs.filter(~is_holdout()))
    prediction = language.predict_language("text", models).alias("guess")
    predictions = docs.select("doc_id", is_holdout().alias("held_out"), prediction)
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )
