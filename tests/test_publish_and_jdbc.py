"""Catalog publishing and JDBC: create/replace rules, one-commit replace, parallel scans."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tabulon.sources import catalog

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _database(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='db-')}'")
    return name


def test_create_replace_and_modes(spark):
    table = f"{_database(spark)}.dashboard"
    root = tempfile.mkdtemp(prefix="publish-")
    first = spark.createDataFrame([("C1", 1.0), ("C2", 2.0)], "customerno string, amount double")
    catalog.publish(first, table, "create", root=root, description="made-up dashboard")
    with pytest.raises(catalog.TableExistsError):
        catalog.publish(first, table, "create", root=root, description="again")
    second = spark.createDataFrame([(3.0, "C3")], "amount double, customerno string")
    catalog.publish(second, table, "replace")
    assert [tuple(r) for r in spark.table(table).collect()] == [("C3", 3.0)]
    assert catalog.table_properties(spark, table)["certified"] == "true"
    assert spark.catalog.getTable(table).description == "made-up dashboard"
    with pytest.raises(ValueError, match="unknown publish mode"):
        catalog.publish(second, table, "update")
    assert spark.table(table).count() == 1


def test_replace_requires_existing_table(spark):
    df = spark.createDataFrame([("C1",)], "customerno string")
    with pytest.raises(ValueError, match="does not exist"):
        catalog.publish(df, f"{_database(spark)}.missing", "replace")


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_invoice_pipeline_rerun_leaves_same_published_rows(spark):
    from frames import data_dir

    from tabulon.plans import invoice, pipelines

    lines = spark.read.parquet(f"{data_dir('odd')}/invoice_lines.parquet")
    table = f"{_database(spark)}.{pipelines.DASHBOARD_TABLE}"
    stale = invoice.customer_dashboard(lines.where(F.col("extracted_at") < F.lit("2023-01-01").cast("timestamp_ntz")))
    pipelines.publish_dashboard(stale, table, "create", root=tempfile.mkdtemp(prefix="publish-"))
    first = pipelines.invoice_dashboard_publish(spark, lines, tempfile.mkdtemp(prefix="stage-") + "/s", table)
    rows = sorted(tuple(r) for r in first.collect())
    again = pipelines.invoice_dashboard_publish(spark, lines, tempfile.mkdtemp(prefix="stage-") + "/s", table)
    assert sorted(tuple(r) for r in again.collect()) == rows
    want = invoice.customer_dashboard(lines)
    assert spark.table(table).exceptAll(want).count() == 0 and want.exceptAll(spark.table(table)).count() == 0
    assert catalog.table_properties(spark, table)["certified"] == "true"
    assert {r["operation"] for r in spark.table(table).collect()} == {"DHL"}


def test_command_line_runs_a_job(spark, capsys):
    from frames import data_dir

    from tabulon.__main__ import main

    assert main(["--list"]) == 0
    assert "customer_dashboard: One row per customer" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="cli-") + "/summary"
    assert main(["hospital_summary", data_dir("sf0.001"), out]) == 0
    hospitals = spark.read.parquet(f"{data_dir('sf0.001')}/transfusions.parquet").select("source_file").distinct()
    assert spark.read.parquet(out).count() == hospitals.count()
