"""Streams with timers and joins over files that arrive one by one, stored hashes and sketches."""

import os
import tempfile
from datetime import date, datetime, timedelta

from frames import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from tabulon.operators.differences import differences, differing_leaves, store_hashed
from tabulon.plans import estimates, result_sql
from tabulon.streaming import customers


def arriving(spark, rows, order, files):
    """A stream of ``rows`` as files that arrive in ``order``."""
    staged, inbox = tempfile.mkdtemp(prefix="staged-"), tempfile.mkdtemp(prefix="inbox-")
    rows.repartitionByRange(files, order).write.mode("overwrite").parquet(staged)
    for i, name in enumerate(sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))):
        os.link(f"{staged}/{name}", f"{inbox}/part-{i}.parquet")
        os.utime(f"{inbox}/part-{i}.parquet", (i, i))
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(inbox)


def test_lapses_of_customers_who_arrive_in_pieces(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/invoice_lines.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    # Visits of up to ten days arrive mixed up.
    mixed = F.date_add(F.to_date("enter_date"), F.pmod(F.xxhash64("line_id"), F.lit(10)).cast("int"))
    stream = arriving(spark, rows.withColumn("arrives", mixed), "arrives", 4)
    for _ in range(2):  # the restart finds nothing new
        customers.lapse_stream(stream, f"{work}/lapses", f"{work}/ck")
    found = customers.lapsed_customers(spark, f"{work}/lapses")
    assert found.count() > 100
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck_for(data_dir("odd")), result_sql("lapsed_customers_stream")))


def test_lapses_by_hand(spark):
    # Made-up visits: B comes back after exactly the limit, C after one day more, D too late to tell.
    first = datetime(2024, 1, 1, 9)
    visits = [("A", 0), ("A", 0), ("B", 0), ("B", 20), ("C", 0), ("C", 21), (None, 0), ("D", 75), ("E", 100)]
    rows = spark.createDataFrame([(c, first + timedelta(days=d)) for c, d in visits], "customerno string, enter_date timestamp_ntz")
    work = tempfile.mkdtemp(prefix="stream-")
    customers.lapse_stream(arriving(spark, rows, "enter_date", 2), f"{work}/lapses", f"{work}/ck", lapse_days=20, late_by="5 days")
    found = sorted(map(tuple, customers.lapsed_customers(spark, f"{work}/lapses").collect()))
    assert found == [("A", date(2024, 1, 1)), ("B", date(2024, 1, 21)), ("C", date(2024, 1, 1)), ("C", date(2024, 1, 22))]


def test_lapses_in_a_session_that_is_not_the_active_one(spark):
    # Made-up visits: A stays away, B is seen last.
    own = spark.newSession()
    visits = [("A", datetime(2024, 1, 1, 9)), ("B", datetime(2024, 6, 1, 9))]
    rows = spark.createDataFrame(visits, "customerno string, enter_date timestamp_ntz")  # makes the other session the active one
    work = tempfile.mkdtemp(prefix="stream-")
    customers.lapse_stream(arriving(own, rows, "enter_date", 1), f"{work}/lapses", f"{work}/ck", lapse_days=20)
    assert list(map(tuple, customers.lapsed_customers(own, f"{work}/lapses").collect())) == [("A", date(2024, 1, 1))]


def test_only_leaves_that_changed_are_read(spark):
    # Made-up rows: one changes, one is new, one is gone, one moves to another part, and a null changes its column.
    schema = "id bigint, month string, a string, b string"
    same = [(i, f"2024-{i % 6 + 1:02}", str(i), None) for i in range(600)]
    old = same + [(1000, "2024-02", "x", None), (1001, "2024-03", "gone", None), (1002, "2024-04", "moves", None), (1003, None, None, "y")]
    new = same + [(1000, "2024-02", None, "x"), (1002, "2024-05", "moves", None), (1003, None, None, "y"), (1004, "2024-05", "new", None)]
    root = tempfile.mkdtemp(prefix="hashed-")
    for rows, name in ((old, "old"), (new, "new")):
        store_hashed(spark.createDataFrame(rows, schema), f"{root}/{name}", "id", F.col("month"), leaves=50)
    leaves = differing_leaves(spark, f"{root}/old", f"{root}/new").collect()
    assert {leaf["__part"] for leaf in leaves} == {"2024-02", "2024-03", "2024-04", "2024-05"} and len(leaves) <= 5
    found = {r["id"]: (r["change"], r["differing"]) for r in differences(spark, f"{root}/old", f"{root}/new", "id").collect()}
    assert found == {1000: ("changed", ["a", "b"]), 1001: ("removed", None), 1002: ("changed", ["month"]), 1004: ("added", None)}
    assert differences(spark, f"{root}/old", f"{root}/old", "id").count() == 0
    store_hashed(spark.createDataFrame([], schema), f"{root}/none", "id", F.col("month"), leaves=50)
    assert differences(spark, f"{root}/none", f"{root}/new", "id").where("change = 'added'").count() == len(new)


def test_merged_sketches_estimate_any_period(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/invoice_lines.parquet")
    sketches = estimates.daily_customer_sketches(rows).persist()
    con = duck_for(data_dir("odd"))

    def counts(first, last):
        return dict(con.execute(f"""SELECT store_code, count(DISTINCT customerno) FROM invoice_lines WHERE customerno IS NOT NULL
            AND enter_date >= DATE '{first}' AND enter_date < DATE '{last}' + 1 GROUP BY 1""").fetchall())

    def near(found, want):
        return set(found) == set(want) and all(abs(found[k] - n) <= 0.05 * n for k, n in want.items())

    first, last = date(2022, 2, 10), date(2023, 5, 3)
    assert near(dict(map(tuple, estimates.customers_between(sketches, F.lit(first), F.lit(last)).collect())), counts(first, last))
    active = estimates.active_customers(sketches).where("month = '2023-06-01'").collect()
    for months, begin in ((3, date(2023, 4, 1)), (12, date(2022, 7, 1))):
        found = {r["store_code"]: r[f"customers_{months}m"] for r in active if r[f"customers_{months}m"]}
        assert near(found, counts(begin, date(2023, 6, 30)))


def test_storing_hashes_moves_no_rows(spark):
    root = tempfile.mkdtemp(prefix="hashed-")
    store_hashed(spark.range(0, 900, 1, 3), root, "id", F.lit("all"))
    assert len([name for name in os.listdir(f"{root}/rows") if name.endswith(".parquet")]) == 3
    assert spark.read.parquet(f"{root}/rows").count() == 900
