"""Shopping reports and the indication check on small made-up tables, against results worked out by hand or in Python."""

import random
import re
from datetime import datetime, timedelta

import pytest
from frames import data_dir

from tabulon.operators.as_of import latest_entry
from tabulon.plans import shopping, transfusion

LINE = "line_id long, invoiceno string, customerno string, main_category_code string, price_tag int, enter_date timestamp_ntz"


def test_pairs_count_invoices_once_and_skip_bundles(spark):
    day = datetime(2024, 1, 5)
    items = [("i1", "04"), ("i1", "4"), ("i1", "4"), ("i1", "115"), ("i2", "04"), ("i2", "4"), ("i3", "04"), ("i3", None), (None, "4")]
    lines = spark.createDataFrame([(n, i, "c", code, None, day) for n, (i, code) in enumerate(items)], LINE)
    (row,) = shopping.bundle_candidates(lines).collect()
    assert tuple(row) == ("04", "4", 2, 3, 2, 2 * 3 / (3 * 2))
    assert shopping.bundle_candidates(lines.limit(0)).count() == 0


def test_retention_counts_each_customer_once_a_month(spark):
    visits = [("a", datetime(2023, 12, 31)), ("a", datetime(2024, 2, 1)), ("a", datetime(2024, 2, 9)),
              ("b", datetime(2023, 12, 1)), (None, datetime(2024, 1, 1))]
    lines = spark.createDataFrame([(n, None, c, None, None, t) for n, (c, t) in enumerate(visits)], LINE)
    got = sorted(tuple(r)[1:] for r in shopping.customer_retention(lines).collect())
    assert got == [(0, 2, 2, 1.0), (2, 2, 1, 0.5)]


def test_as_of_join_matches_a_search_of_all_entries(spark):
    rng, start = random.Random(3), datetime(2024, 1, 1)
    times = [start + timedelta(days=7 * i) for i in range(30)]
    keys = ["a", "a", "a", "b", None]
    rows = [(i, rng.choice(keys), rng.choice([*times, None])) for i in range(300)]
    entries = [(i, rng.choice(keys), rng.choice([*times, None])) for i in range(60)]
    got = latest_entry(spark.createDataFrame(rows, "id int, key string, at timestamp_ntz"),
                       spark.createDataFrame(entries, "entry_id int, key string, since timestamp_ntz"),
                       ["key"], "at", ["since", "entry_id"]).collect()
    assert len(got) == len(rows)
    for r in got:
        fit = [(since, i) for i, key, since in entries if key and key == r["key"] and since and r["at"] and since <= r["at"]]
        assert (tuple(r["entry"]) if r["entry"] else None) == max(fit, default=None)


def newest_reading(history, label, issued):
    """The same rule in plain Python: the time before each reading, then the latest within a day."""
    best = None
    for found in re.finditer(re.escape(label) + r" = ([0-9]+(?:\.[0-9]+)?)", history or ""):
        before = re.findall(r"[0-9]+\.[0-9]+\.[0-9]+ [0-9]+:[0-9]+", history[:found.start()])
        try:
            time = datetime.strptime(before[-1], "%d.%m.%Y %H:%M") if before else None
        except ValueError:
            time = None
        if time and issued and timedelta(0) <= issued - time <= timedelta(hours=24) and (best is None or time >= best[0]):
            best = (time, float(found.group(1)))
    return best or (None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_indication_check_matches_python(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/transfusions.parquet")
    history = {r["unit_no"]: r["history"] for r in rows.collect()}
    labels = {pc.name: pc.lab_label for pc in transfusion.PRODUCT_CLASSES}
    got = transfusion.indication_check(rows).collect()
    assert {r["verdict"] for r in got} == {"no_recent_value", "off_indication", "indicated"}
    for r in got:
        assert (r["lab_time"], r["lab_value"]) == newest_reading(history[r["unit_no"]], labels[r["class"]], r["issued"]), r


def test_indication_check_on_made_up_histories(spark):
    # Made-up rows: a later entry written first, equal times, an impossible time, a value a day and a minute old.
    cases = [
        ("02.01.2024 09:00 HGB = 9.5; 02.01.2024 08:00 HGB = 11", 9.5, "indicated"),
        ("02.01.2024 09:00 HGB = 9.5 HGB = 10.5", 10.5, "off_indication"),
        ("02.01.2024 09:00 PLT = 80 | 31.02.2024 09:30 HGB = 12", None, "no_recent_value"),
        ("01.01.2024 09:59 HGB = 12", None, "no_recent_value"),
        ("01.01.2024 10:00 HGB = 12", 12.0, "off_indication"),
        ("HGB = 12", None, "no_recent_value"),
        (None, None, "no_recent_value"),
    ]
    rows = spark.createDataFrame(
        [("H.xlsx", str(i), "Eritrosit", "02.01.2024 10:00", text) for i, (text, _, _) in enumerate(cases)] * 2,
        "source_file string, unit_no string, product string, issued_at string, history string")
    got = {int(r["unit_no"]): (r["lab_value"], r["verdict"]) for r in transfusion.indication_check(rows).collect()}
    assert got == {i: (value, verdict) for i, (_, value, verdict) in enumerate(cases)}
