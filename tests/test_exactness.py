"""Cases where digits, rows or files used to be at risk: small amounts, null groups, odd folders."""

import math
import tempfile

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from tabulon.functions import money
from tabulon.operators.group_index import with_group_row_index
from tabulon.plans import invoice, pipelines
from tabulon.sources import workbooks


def test_dashboard_amounts_equal_unrounded_sums(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/invoice_lines.parquet")
    lines = invoice.customer_lines(raw).where("is_eligible and category = 'CONSUMABLES'").select("line_id").distinct()
    want = {}
    for row in invoice.unbundle_revenue(raw.distinct()).join(lines, "line_id").collect():
        want.setdefault(row["customerno"], []).append(row["allocated_revenue"] or 0.0)
    got = {r["customerno"]: r["consumables"] for r in invoice.customer_dashboard(raw.distinct()).collect()}
    assert want
    for customer, amounts in want.items():
        scale = math.fsum(map(abs, amounts))
        assert math.isclose(got[customer], math.fsum(amounts), rel_tol=1e-9, abs_tol=1e-12 * scale), customer


def test_fine_total_keeps_small_digits_in_any_order(spark):
    amounts = [(1e-9,), (0.1,), (-0.1,), (None,), (float("nan"),)]
    for rows in (amounts, amounts[::-1]):
        df = spark.createDataFrame(rows, "x double").repartition(3)
        assert df.agg(money.fine_total(F.col("x"))).first()[0] == 1e-9


def test_null_group_is_numbered_like_any_other(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 3)], "g string, v int")
    got = sorted(tuple(r) for r in with_group_row_index(df, "g", ["v"]).select("v", "row_index", "group_rows").collect())
    assert got == [(1, 0, 2), (2, 1, 2), (3, 0, 1)]


def test_missing_folder_and_skipped_workbooks_are_errors(spark):
    root = tempfile.mkdtemp(prefix="books-")
    with pytest.raises(FileNotFoundError):
        workbooks.scan_workbooks(spark, f"{root}/missing", ["a"])
    assert workbooks.scan_workbooks(spark, root, ["a"]).count() == 0
    open(f"{root}/_b.xlsx", "wb").close()
    with pytest.raises(ValueError, match="_b.xlsx"):
        workbooks.scan_workbooks(spark, root, ["a"])


def test_stage_tells_empty_text_from_null(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, " ")], "id int, state string")
    stage = pipelines.stage_extract(spark, df, tempfile.mkdtemp(prefix="stage-") + "/lines")
    assert {r["ID"]: r["STATE"] for r in stage.collect()} == {"1": "", "2": None, "3": " "}
