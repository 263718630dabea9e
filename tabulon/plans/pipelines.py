"""End-to-end jobs: extract, stage, build, publish.

The invoice pipeline extracts lines with upper-cased column names, stages
them as a headed UTF-8 CSV with every value as text, reads the stage back
without type inference, tags the operation, builds the customer dashboard and
replaces the rows of the published dashboard table. Casting the staged text
is strict, so a ``price_tag`` that is not an integer fails the job. Each run
stages into its own new folder and publishing swaps versions atomically, so
rerunning after a stop at any point leaves the same published rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import rules
from tabulon.plans import invoice
from tabulon.sources import catalog
from tabulon.sources.csv_io import read_csv_strings, write_csv_extract

log = logging.getLogger(__name__)

DASHBOARD_TABLE = "vdo_dashboard_data"
DASHBOARD_DESCRIPTION = "Customer dashboard: profile, fee flags and unbundled revenue per product category"


def publish_dashboard(dashboard: DataFrame, table: str, mode: str, root: str | None = None) -> str:
    """Publish a customer dashboard as ``table`` with mode ``create`` or ``replace``."""
    return catalog.publish(dashboard, table, mode, root=root, description=DASHBOARD_DESCRIPTION)


def stage_extract(spark: SparkSession, extract: DataFrame, stage_path: str) -> DataFrame:
    """Stage an extract as text CSV and read it back with every column as text.

    A CSV file with line breaks inside fields cannot be split when read, so
    the stage is written as at least one part per core and read back in
    parallel.
    """
    cores = spark.sparkContext.defaultParallelism
    if extract.rdd.getNumPartitions() < cores:
        extract = extract.repartition(cores)
    written = write_csv_extract(extract, stage_path, keep_empty=True)
    log.info("staged %d invoice lines at %s", written, stage_path)
    return read_csv_strings(spark, stage_path, keep_empty=True)


def invoice_dashboard_publish(
    spark: SparkSession,
    extract: DataFrame,
    stage_path: str,
    table: str = DASHBOARD_TABLE,
    operation: str = rules.OPERATION,
) -> DataFrame:
    """Run the invoice pipeline into the existing published ``table``; return its rows."""
    staged = stage_extract(spark, extract, stage_path).withColumn("OPERATION", F.lit(operation))
    dashboard = invoice.customer_dashboard(staged, operation)
    catalog.replace_published(dashboard, table)
    return spark.table(table)
