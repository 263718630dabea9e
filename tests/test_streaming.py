"""Streams over several arriving files: restarts neither lose nor double-count rows."""

import os
import tempfile
from datetime import datetime

import pytest
from frames import data_dir
from pyspark.sql import functions as F
from tabulon.plans import invoice, invoice_reports, transfusion
from tabulon.streaming import invoices, transfusions


def _split_into_files(spark, table, parts, order):
    """Copy a test table into a new folder as ``parts`` files of the same table."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    rows = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    staged = f"{folder}/staged"
    rows.repartitionByRange(parts, order).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return rows, staged, files


def test_transfusion_summary_stream_restarts(spark):
    rows, staged, files = _split_into_files(spark, "transfusions", 4, "unit_no")
    inbox = tempfile.mkdtemp(prefix="inbox-")
    work = tempfile.mkdtemp(prefix="stream-")
    for i, name in enumerate(files):
        os.link(f"{staged}/{name}", f"{inbox}/transfusions.parquet-{i}")
    schema_folder = tempfile.mkdtemp(prefix="schema-")
    rows.limit(0).write.mode("overwrite").parquet(f"{schema_folder}/transfusions.parquet")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    transfusions.summary_stream(stream, f"{work}/state", f"{work}/ck")
    transfusions.summary_stream(stream, f"{work}/state", f"{work}/ck")  # restart: nothing new to do
    got = {r["hospital"]: r.asDict() for r in transfusions.summary_from_state(spark, f"{work}/state").collect()}
    want = {r["hospital"]: r.asDict() for r in transfusion.hospital_summary(rows).collect()}
    assert got == want
    assert len(os.listdir(f"{work}/state")) == 4  # one per file, none from the restart


def test_dashboard_stream_with_late_lines(spark):
    rows, staged, files = _split_into_files(spark, "invoice_lines", 5, "extracted_at")
    inbox = tempfile.mkdtemp(prefix="inbox-")
    work = tempfile.mkdtemp(prefix="stream-")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    for i, name in enumerate(files):
        os.link(f"{staged}/{name}", f"{inbox}/part-{i}.parquet")
        invoices.dashboard_stream(stream, f"{work}/state", f"{work}/ck")
    got = {r["customerno"]: r for r in invoices.dashboard_from_state(spark, f"{work}/state").collect()}
    want = {r["customerno"]: r for r in invoice.customer_dashboard(rows).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for col, value in row.asDict().items():
            other = got[key][col]
            if isinstance(value, float):
                assert abs(value - other) <= 1e-9 * max(1.0, abs(value)), (key, col)
            else:
                assert value == other, (key, col)


def test_history_restates_any_moment(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/invoice_lines.parquet")
    history = invoice_reports.line_history(rows)
    for moment in ("2021-06-01 00:00:00", "2023-02-03 04:05:06", "2030-01-01 00:00:00"):
        at = F.lit(moment).cast("timestamp_ntz")
        want = invoice_reports.latest_lines(rows.where(F.col("extracted_at") <= at)).drop("extracted_at")
        got = invoice_reports.lines_known_at(history, at)
        assert got.exceptAll(want).count() == 0 and got.count() == want.count()


STORED_STREAMS = {
    "customer_dashboard_stream": "customer_dashboard",
    "daily_category_revenue_stream": "daily_category_revenue_stream",
    "fresh_price_stream": "fresh_price_stream",
    "hospital_summary_stream": "hospital_summary",
    "invoice_upsert_stream": "invoice_latest_version",
    "lapsed_customers_stream": "lapsed_customers_stream",
}
