"""CSV extracts round-trip text exactly; row numbers and pages cover every row once."""

import os
import tempfile

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from tabulon import jobs
from tabulon.functions import rules
from tabulon.operators.row_index import with_row_index
from tabulon.sources import csv_io
from tabulon.sources.csv_io import read_csv_strings, write_csv_extract

# Made-up text values that are hard to carry through CSV.
TRICKY = ["04", "NA", "null", "NaN", 'kampanya "yaz"', "a, b", "satır bir\nsatır iki", "  padded  ",
          "=1+2", "Şişli ğüİı", "x" * 900, "", None, '"', "\r\nend"]


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(TRICKY)], "id bigint, note string").repartition(3)
    path = tempfile.mkdtemp(prefix="extract-") + "/out"
    assert write_csv_extract(df, path) == len(TRICKY)
    back = {int(r["ID"]): r["NOTE"] for r in read_csv_strings(spark, path).collect()}
    for i, value in enumerate(TRICKY):
        assert back[i] == (None if value in ("", None) else value), repr(value)
    tokens = {int(r["ID"]): r["NOTE"] for r in read_csv_strings(spark, path, rules.CSV_NULL_TOKENS).collect()}
    assert tokens[1] is None and tokens[2] is None and tokens[3] is None and tokens[0] == "04"
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    for part in parts:
        with open(os.path.join(path, part), encoding="utf-8") as fh:
            assert fh.readline().strip() == "ID,NOTE"


def test_row_index_has_no_gaps_with_ties_and_many_partitions(spark):
    df = spark.range(5000).select((F.col("id") % 37).alias("k"), F.col("id").alias("v")).repartition(13)
    indexed, total = with_row_index(df, ["k"], partitions=11)
    rows = indexed.collect()
    assert total == 5000
    assert sorted(r["row_index"] for r in rows) == list(range(5000))
    ordered = sorted(rows, key=lambda r: r["row_index"])
    assert [r["k"] for r in ordered] == sorted(r["k"] for r in rows)


def test_row_index_spreads_a_hot_order_value(spark):
    # Made-up table where one order value holds most rows.
    df = spark.range(4000).select(F.when(F.col("id") < 3000, F.lit(1)).otherwise(F.col("id")).alias("k"),
                                  F.col("id").alias("v"))
    indexed, total = with_row_index(df, ["k"], partitions=8)
    sizes = [n for n in indexed.rdd.glom().map(len).collect() if n]
    assert total == 4000 and max(sizes) < 3000
    rows = sorted(indexed.collect(), key=lambda r: r["row_index"])
    assert [r["row_index"] for r in rows] == list(range(4000))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


def test_legacy_workbooks_are_listed_but_not_read(spark, tmp_path, caplog):
    names = ["Merkez.xlsx", *(f"eski {i}.xls" for i in range(7))]  # made-up folder listing
    spark.createDataFrame([(f"incoming/{name}", name) for name in names], "file_path string, file_name string") \
        .write.parquet(str(tmp_path / "workbook_files.parquet"))
    spark.read.parquet(f"{data_dir('odd')}/transfusions.parquet").limit(3).write.parquet(str(tmp_path / "transfusions.parquet"))
    found = jobs.file_discovery(spark, str(tmp_path))
    assert sorted((r["file_name"], r["format"], r["hospital"]) for r in found.collect()) == sorted(
        (name, name.rsplit(".")[-1], name.rsplit(".")[0]) for name in names)
    assert all(name in caplog.text for name in names[1:])
    with pytest.raises(ValueError) as error:
        jobs.transfusion_audit(spark, str(tmp_path))
    assert all(name in str(error.value) for name in names[1:])


def test_parts_of_an_extract_stay_small(spark, monkeypatch):
    monkeypatch.setattr(csv_io, "PART_ROWS", 100)
    path = tempfile.mkdtemp(prefix="extract-")
    assert csv_io.write_csv_extract(spark.range(0, 450, 1, 1), path) == 450
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 5
    assert sorted(int(row["ID"]) for row in csv_io.read_csv_strings(spark, path).collect()) == list(range(450))
