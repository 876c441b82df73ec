"""Look up CIKs in the SEC ticker directory and plan document downloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, max_by

from factvintage.functions.identifiers import pad_cik
from factvintage.functions.logic import first_matching_label
from factvintage.sources.documents import FILE_SUFFIX, PREDECESSOR_SEPARATOR


def get_listed_ciks(directory: DataFrame) -> DataFrame:
    """Return the ``listed_cik`` from each ticker's last directory entry."""
    return directory.groupBy("ticker").agg(
        pad_cik(max_by("cik_str", "entry_no")).alias("listed_cik")
    )


def get_predecessor_pairs(predecessors: DataFrame) -> DataFrame:
    """Return each predecessor's padded ``cik`` with its successor's ``ticker``."""
    return predecessors.select("ticker", pad_cik(col("cik")).alias("cik"))


def plan_downloads(
    universe: DataFrame,
    predecessors: DataFrame,
    directory: DataFrame,
    documents: DataFrame,
    refresh: bool = False,
) -> DataFrame:
    """Return one row per document required by the universe, with the ``action`` to take.

    The action is 'cached' if the document is already downloaded and ``refresh`` is false,
    'missing' if its company is not in the ticker directory, and 'fetch' otherwise.
    """
    tickers_df = universe.select("ticker")
    current_docs_df = tickers_df.join(
        get_listed_ciks(directory), "ticker", "left"
    ).select(
        "ticker",
        lit("current").alias("role"),
        col("listed_cik").alias("cik"),
        concat("ticker", lit(FILE_SUFFIX)).alias("file_name"),
    )
    predecessor_file_name = concat(
        "ticker", lit(PREDECESSOR_SEPARATOR), "cik", lit(FILE_SUFFIX)
    )
    predecessor_docs_df = (
        get_predecessor_pairs(predecessors)
        .join(tickers_df, "ticker", "semi")
        .withColumns({"role": lit("predecessor"), "file_name": predecessor_file_name})
    )
    downloaded_df = documents.select("file_name", lit(not refresh).alias("reusable"))
    action = first_matching_label(
        {"cached": col("reusable"), "missing": col("cik").isNull()}, "fetch"
    )
    required_df = current_docs_df.unionByName(predecessor_docs_df).join(
        downloaded_df, "file_name", "left"
    )
    return required_df.select(
        "ticker", "role", "cik", "file_name", action.alias("action")
    )
