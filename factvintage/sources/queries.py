"""Entry points for ingestion jobs that run on a folder of input tables.

Jobs that write tables take the warehouse root as ``output``, which defaults to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from factvintage.sources.commits import new_label
from factvintage.sources.directory import plan_downloads
from factvintage.sources.ingestion import load_documents, refresh_registrants
from factvintage.sources.inputs import Inputs
from factvintage.sources.validation import get_rejected_facts
from factvintage.sources.warehouse import Warehouse


def download_plan(
    spark: SparkSession, data_dir: str, refresh: bool = False
) -> DataFrame:
    """Determine which registrants' documents need to be downloaded."""
    inputs = Inputs(spark, data_dir)
    return plan_downloads(
        inputs["company_universe"],
        inputs["predecessor_ciks"],
        inputs["ticker_directory"],
        inputs["filer_documents"],
        refresh,
    )


def ingest_company_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the downloaded documents into the raw fact table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    load_documents(inputs["filer_documents"], inputs["concept_map"], warehouse)
    return warehouse.table("raw_facts").read()


def refresh_company_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert new downloads into the stored raw table. Reuse ``run_id`` to resume a run."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    if "raw_facts" not in warehouse:
        warehouse.table("raw_facts").replace(inputs["raw_facts"])
    return refresh_registrants(
        inputs["filer_documents"],
        inputs["concept_map"],
        warehouse,
        run_id or new_label(),
    )


def rejected_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine raw facts that fail validation, and write rejection counts by reason."""
    raw = Inputs(spark, data_dir)["raw_facts"]
    warehouse = Warehouse(spark, output)
    rejected = warehouse.table("rejected_facts").replace(get_rejected_facts(raw))
    warehouse.table("rejection_counts").replace(rejected.groupBy("reason").count())
    return rejected
