"""The company and date dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    last_day,
    lit,
    month,
    quarter,
    struct,
    unix_date,
    when,
    year,
)

from factvintage.models.staging import deduplicate_facts
from factvintage.operators.suspects import GROUP_HASH, group_hash, suspect_rows
from factvintage.session import set_aside
from factvintage.settings import Settings

COMPANY_NAME_KEY = ("ticker", "cik", "entity_name")

_FILING_KEY = ("cik", "accession_number")


def names_used(staged: DataFrame) -> DataFrame:
    """Return each distinct ticker, CIK and entity name combination with its ``last_filed`` date."""
    return staged.groupBy(*COMPANY_NAME_KEY).agg(
        F.max("filed_date").alias("last_filed")
    )


def names_used_before_dedup(keyed_facts: DataFrame) -> DataFrame:
    """Compute ``names_used`` from facts that are not yet deduplicated. Triggers Spark jobs.

    Duplicates only occur within a filing. If all its rows share the same ticker, name and filing
    date, it does not matter which duplicate is kept, so only inconsistent filings are deduplicated.
    """
    header_columns = [*COMPANY_NAME_KEY, "filed_date"]
    filing_headers = set_aside(
        keyed_facts.select(group_hash(_FILING_KEY), *header_columns).distinct()
    )
    inconsistent_filings = (
        filing_headers.groupBy(GROUP_HASH).count().filter(col("count") > 1)
    )
    consistent_filings = filing_headers.join(inconsistent_filings, GROUP_HASH, "anti")
    deduplicated = deduplicate_facts(
        suspect_rows(keyed_facts, _FILING_KEY, inconsistent_filings)
    )
    return names_used(
        consistent_filings.select(header_columns).union(
            deduplicated.select(header_columns)
        )
    )


def build_company_dimension(names: DataFrame, universe: DataFrame) -> DataFrame:
    """Build one row per ticker that has data, with its CIK, latest filed name and sector."""
    newest_first = when(
        col("entity_name").isNotNull(), struct(-unix_date("last_filed"), "entity_name")
    )
    companies = names.groupBy("ticker").agg(
        F.min("cik").alias("cik"),
        F.min(newest_first)["entity_name"].alias("company_name"),
    )
    return companies.join(universe.select("ticker", "sector"), "ticker", "left")


def build_date_dimension(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build one row per day in the configured calendar range."""
    n_days = (settings.calendar_end - settings.calendar_start).days + 1
    day = date_add(lit(settings.calendar_start), col("id").cast("int"))
    return spark.range(0, n_days, numPartitions=1).select(
        day.alias("date_day"),
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        month(day).alias("calendar_month"),
        (day == last_day(day)).alias("is_month_end"),
    )
