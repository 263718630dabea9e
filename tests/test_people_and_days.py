"""Lab results, repeated transfusions, customer groups and open orders, worked out by hand or by plain loops."""

import random
import re
from datetime import date, datetime, timedelta

from frames import data_dir
from pyspark.sql import functions as F

from tabulon.functions import rules
from tabulon.operators.ranks import rank_scores
from tabulon.plans import customers, stores, transfusion

TIME = re.compile(rules.ENTRY_TIME_PATTERN)


def day_first(text):
    day, month, year, hour, minute = map(int, re.split("[. :]", text))
    try:
        return datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def readings(history, label):
    """Time and number text of every ``label = number``, with the nearest time written before it."""
    for found in re.finditer(rf"({label}) = (?=([0-9]+(?:[.,][0-9]+)?))", history or ""):
        times = TIME.findall(history[:found.start()])
        if times and day_first(times[-1]):
            yield found[1], day_first(times[-1]), found[2]


def test_lab_results_by_hand(spark):
    # Made-up histories.
    history = "1.2.2024 8:05 HGB = 9,5 SGPT = 40.PLT = 85.000; 31.02.2024 10:00 INR = 1.2 | 02.02.2024 09:00 2WBC = 7 INR istendi"
    rows = [("A.xlsx", "1", "u1", history), ("A.xlsx", "1", "u2", history), ("A.xlsx", "1", "u2", history), ("A.xlsx", None, "u3", history),
            ("B.xlsx", "1", "u4", "HGB = 7 02.02.2024 09:00 HGB = 03.02.2024 10:00 Üre = 5"), ("B.xlsx", "1", "u5", None)]
    found = transfusion.lab_results(spark.createDataFrame(rows, "source_file string, patient_id string, unit_no string, history string"))
    first, second = datetime(2024, 2, 1, 8, 5), datetime(2024, 2, 2, 9)
    assert sorted(map(tuple, found.collect())) == [
        ("A", "1", "HGB", first, 9.5, 2), ("A", "1", "PLT", first, 85.0, 2), ("A", "1", "SGPT", first, 40.0, 2), ("A", "1", "WBC", second, 7.0, 2),
        ("B", "1", "HGB", second, 3.02, 1), ("B", "1", "Üre", datetime(2024, 2, 3, 10), 5.0, 1)]


def test_lab_results_of_all_histories(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/transfusions.parquet")
    want = {}
    for r in rows.where("patient_id is not null").collect():
        for lab, taken, number in readings(r["history"], r"[^\W\d_][^\W_]*"):
            key = (r["source_file"].removesuffix(".xlsx"), r["patient_id"], lab, taken, float(number.replace(",", ".")))
            want.setdefault(key, set()).add(r["unit_no"])
    found = {tuple(r)[:5]: r["transfusions"] for r in transfusion.lab_results(rows).collect()}
    assert found == {key: len(units) for key, units in want.items()}


def test_repeated_transfusions_of_all_patients(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/transfusions.parquet")
    # Few patients come twice in these rows, so every hundred of them are taken as one.
    rows = rows.withColumn("patient_id", F.left("patient_id", F.length("patient_id") - 2))
    issued = transfusion.evidence_age(rows).where("issued is not null").select("unit_no", "issued").distinct().collect()
    issued = dict(map(tuple, issued))
    given, read = {}, {}
    for r in {tuple(r): r for r in rows.where("patient_id is not null").collect()}.values():
        for pc in transfusion.PRODUCT_CLASSES:
            key = (r["source_file"].removesuffix(".xlsx"), r["patient_id"], pc.name)
            read.setdefault(key, set()).update(taken for _, taken, _ in readings(r["history"], pc.lab_label))
            if r["unit_no"] in issued and any(text in (r["product"] or "") for text in pc.product_texts):
                given.setdefault(key, []).append((issued[r["unit_no"]], r["unit_no"]))
    want = set()
    for key, times in given.items():
        times.sort()
        for (before, previous), (now, unit) in zip(times, times[1:]):
            want.add((*key, unit, now, previous, before, any(before < taken <= now for taken in read[key])))
    found = transfusion.repeat_transfusion_check(rows).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)
    assert {r["rechecked"] for r in found} == {True, False}


def test_names_of_one_person(spark):
    # Made-up customers: number, birth day, name.
    people = [("9", "1980-01-02", "Işıl  ÇELİK"), ("10", "1980-01-02", " isil çelik "), ("11", "1980-01-02", "ışıl çelik"),
              ("12", "1980-01-02", "Isil Celikk"), ("13", "1980-01-03", "Işıl Çelik"), ("14", "1900-01-02", "Ada Kaya"), ("15", "1900-01-02", "Ada Kaya"),
              ("16", "1970-05-05", "Al"), ("17", "1970-05-05", "El"), ("18", "1970-05-05", "Elif Ak"), ("19", "1970-05-05", " "), ("20", "1970-05-05", None),
              ("21", "1999-09-09", "Ada Kaya"), ("21", "1999-09-09", "Ada Kaya"), (None, "1999-09-09", "Ada Kaya")]
    rows = [(number, datetime.fromisoformat(born), name) for number, born, name in people]
    found = customers.customer_duplicates(spark.createDataFrame(rows, "customerno string, birth_date timestamp_ntz, name_surname string"))
    assert sorted(map(tuple, found.collect())) == [("10", "10", 4), ("11", "10", 4), ("12", "10", 4), ("16", "16", 2), ("17", "16", 2), ("9", "10", 4)]


def test_names_are_compared_like_all_pairs(spark):
    rng = random.Random(3)
    names = sorted({" ".join("".join(rng.choice("ab ") for _ in range(rng.randrange(1, 9))).split()) for _ in range(160)} - {""})

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    # Each pair of names has a birth day of its own, so that no group hides a link that was missed.
    pairs = [(a, b) for a in names[:40] for b in names if a != b]
    rows = [(f"{i}{side}", datetime(1950, 1, 1) + timedelta(days=i), name) for i, pair in enumerate(pairs) for side, name in zip("xy", pair)]
    found = customers.customer_duplicates(spark.createDataFrame(rows, "customerno string, birth_date timestamp_ntz, name_surname string"))
    assert {r["person"] for r in found.collect()} == {f"{i}x" for i, (a, b) in enumerate(pairs) if edits(a, b) <= 2}


def test_open_orders_at_midnight(spark):
    # Made-up orders of one store: invoice, hours after 1 January at which they begin and end.
    orders = [("a", 10, 24), ("b", 12, 30), ("c", 24, 26), ("d", 20, 20), ("e", 20, None), ("f", 23, 96), ("g", 30, 31)]
    start = datetime(2024, 1, 1)
    rows = [("S", name, start + timedelta(hours=a), None if b is None else start + timedelta(hours=b)) for name, a, b in orders]
    found = stores.store_open_orders(spark.createDataFrame(
        rows, "store_code string, invoiceno string, enter_date timestamp_ntz, leave_date timestamp_ntz"))
    assert [tuple(r)[1:] for r in found.orderBy("day").collect()] == [
        (date(2024, 1, 1), 3, 3, 2), (date(2024, 1, 2), 2, 3, 1), (date(2024, 1, 3), 0, 1, 1), (date(2024, 1, 4), 0, 1, 0), (date(2024, 1, 5), 0, 0, 0)]


def test_scores_count_smaller_values(spark):
    for values in ([], [7], [1, 1, 1, 1], [3, 1, 2, 2, 9], [1] * 50 + [2] * 30 + list(range(3, 24))):
        df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
        found = df.select("v", rank_scores(df, "v", "id", 5).alias("score")).collect()
        assert all(r["score"] == 1 + 5 * sum(v < r["v"] for v in values) // len(values) for r in found)
