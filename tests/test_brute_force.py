"""Spark expressions against plain-Python versions of the same rules on random input."""

import random
import re
from datetime import datetime
from pyspark.sql import functions as F

from tabulon.functions import labs
from tabulon.functions.timeparse import parse_day_first


def python_day_first(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?", text, re.ASCII)
    if m:
        d, mo, y, h, mi, s = (int(g) if g else 0 for g in m.groups())
    else:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", text, re.ASCII)
        if not m:
            return None
        y, mo, d, h, mi, s = (int(g) for g in m.groups())
    try:
        return datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def random_time_text(rng):
    pick = rng.random()
    if pick < 0.1:
        return rng.choice(["", "-", "x", None, "12.12", "2021-4-3 1:2:3", " 03.04.2021 10:00"])
    day, month = rng.randint(0, 33), rng.randint(0, 14)
    year = rng.choice([2020, 2024, 21, 19999])
    hour, minute, second = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
    if pick < 0.3:
        return f"{year:04d}-{month:02d}-{day:02d} {hour:02d}:{minute:02d}:{second:02d}"
    fmt = rng.choice(["{d}.{m}.{y}", "{d:02d}.{m:02d}.{y} {h}:{mi:02d}", "{d}.{m}.{y} {h:02d}:{mi:02d}:{s:02d}",
                      "{d:02d}/{m:02d}/{y} {h}:{mi}"])
    return fmt.format(d=day, m=month, y=year, h=hour, mi=minute, s=second)


def test_day_first_parse_matches_python(spark):
    rng = random.Random(7)
    texts = [random_time_text(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_day_first(F.col("t")).alias("p")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_day_first(text), text


def random_history(rng):
    # Made-up lab histories mixing labels, separators, commas and text without values.
    parts = []
    for _ in range(rng.randint(0, 4)):
        stamp = f"{rng.randint(1, 28):02d}.{rng.randint(1, 12):02d}.2021 {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}"
        label = rng.choice(["HGB", "PLT", "aPTT", "PT", "INR", "SGPT", "WBC", "hgb"])
        value = rng.choice([str(rng.randint(0, 400)), f"{rng.randint(0, 20)}.{rng.randint(0, 99)}",
                            f"{rng.randint(0, 3)},{rng.randint(0, 9)}", "istendi", "85.000"])
        parts.append(f"{stamp} {label} = {value}" if value != "istendi" else f"{stamp} {label} {value}")
    return rng.choice([" ", "; ", " | ", "\n"]).join(parts) if parts else rng.choice([None, ""])


def python_lab(history, label):
    if history is None:
        return None
    m = re.search(re.escape(label) + r" = ([0-9]+(?:\.[0-9]+)?)", history)
    return float(m.group(1)) if m else None


def test_lab_readings_match_python(spark):
    rng = random.Random(11)
    histories = [random_history(rng) for _ in range(2000)]
    df = spark.createDataFrame([(i, h) for i, h in enumerate(histories)], "i int, h string")
    cols = [labs.lab_value(F.col("h"), label).alias(label) for label in ("HGB", "PLT", "aPTT", "PT", "INR")]
    for r in df.select("i", *cols).collect():
        for label in ("HGB", "PLT", "aPTT", "PT", "INR"):
            assert r[label] == python_lab(histories[r["i"]], label), (histories[r["i"]], label)
