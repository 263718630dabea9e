"""Suggest a category for product codes that fall into ``Other``.

Each code is described by how it is bought:

* for each listed category, the share of the code's sessions that also hold
  a line of that category (the code's own lines left out), and
* its typical price level, the median line revenue on a log scale.

A category's profile is the line-weighted mean profile of its listed codes; an
uncategorised code is suggested the category with the most similar profile
(standardised features, nearest by distance), with the runner-up and the margin between them so weak
suggestions can be reviewed.

Everything is aggregates: code-session pairs, session-category counts, one
join of those two aggregates, and one row of features per code. The category
profiles are one row per category and are inlined as constants, so no code
is ever paired with every category by a join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions import rules
from tabulon.plans import invoice

LISTED = tuple(c for c in rules.CATEGORIES if c != rules.OTHER_CATEGORY)
PRICE_WEIGHT = 0.25


def _c(name: str) -> Column:
    return F.col(name)


def code_profiles(raw: DataFrame, hide: Iterable[str] = ()) -> DataFrame:
    """One row per (code, category as listed) with its buying profile.

    Codes in ``hide`` are treated as uncategorised (``Other``), which is how
    the method is checked on codes whose category is known.
    """
    hidden = [F.lit(h) for h in hide]
    lines = invoice.with_line_flags(invoice.typed_lines(raw).where(_c("customerno").isNotNull()))
    if hidden:
        lines = lines.withColumn(
            "category", F.when(_c("main_category_code").isin(*hidden), F.lit(rules.OTHER_CATEGORY)).otherwise(_c("category")))
    session = ["customerno", "date_tag"]
    per_session = lines.groupBy(*session).agg(
        *[F.count_if(_c("category") == F.lit(c)).alias(f"s_{c}") for c in LISTED])
    per_code_session = lines.groupBy("main_category_code", "category", *session).agg(
        F.count(F.lit(1)).alias("own_lines"))
    paired = per_code_session.join(per_session, session)
    others = {
        c: F.when(_c("category") == F.lit(c), _c(f"s_{c}") - _c("own_lines")).otherwise(_c(f"s_{c}")) > 0
        for c in LISTED
    }
    co = paired.groupBy("main_category_code", "category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("own_lines").alias("lines"),
        *[F.avg(others[c].cast("double")).alias(f"with_{c}") for c in LISTED],
    )
    price = lines.groupBy("main_category_code", "category").agg(
        F.percentile_approx(F.abs(_c("revenue")), 0.5, 1000).alias("median_revenue"))
    return co.join(price, ["main_category_code", "category"]).withColumn(
        "price_level", F.log1p(F.coalesce(_c("median_revenue"), F.lit(0.0))) * F.lit(PRICE_WEIGHT))


FEATURES = [f"with_{c}" for c in LISTED] + ["price_level"]


def suggest_categories(raw: DataFrame, hide: Iterable[str] = ()) -> DataFrame:
    """Per code in ``Other``: lines, sessions, suggested category, similarity, runner-up and margin.

    Features are standardised over all codes first, so what every code shares
    (overall category popularity) does not swamp what sets codes apart.
    ``similarity`` is the negative distance to the category profile.
    """
    profiles = code_profiles(raw, hide)
    stats = profiles.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES],
                         *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES]).collect()[0]
    scaled = profiles.select("main_category_code", "category", "lines", "sessions", *[
        ((_c(f) - F.lit(stats[f"m_{f}"] or 0.0)) / F.lit(stats[f"s_{f}"] or 1.0)).alias(f) for f in FEATURES])
    listed = scaled.where(_c("category") != F.lit(rules.OTHER_CATEGORY))
    centroids = listed.groupBy("category").agg(
        *[(F.sum(_c(f) * _c("lines")) / F.sum("lines")).alias(f) for f in FEATURES]).collect()
    if not centroids:
        raise ValueError("no listed product codes to learn categories from")
    other = scaled.where(_c("category") == F.lit(rules.OTHER_CATEGORY))
    scores = []
    for row in centroids:
        distance = F.sqrt(sum((F.pow(_c(f) - F.lit(row[f]), 2) for f in FEATURES[1:]),
                              F.pow(_c(FEATURES[0]) - F.lit(row[FEATURES[0]]), 2)))
        scores.append(F.struct(F.coalesce(-distance, F.lit(float("-inf"))).alias("score"),
                               F.lit(row["category"]).alias("category")))
    ranked = F.reverse(F.array_sort(F.array(*scores)))
    return other.select(
        "main_category_code", "lines", "sessions",
        ranked.getItem(0).getField("category").alias("suggested_category"),
        ranked.getItem(0).getField("score").alias("similarity"),
        ranked.getItem(1).getField("category").alias("runner_up"),
        (ranked.getItem(0).getField("score") - ranked.getItem(1).getField("score")).alias("margin"),
    )


def holdout_accuracy(raw: DataFrame, fold: int = 5) -> float:
    """Share of listed codes whose category is recovered when hidden, ``fold`` groups at a time."""
    codes = sorted(r[0] for r in invoice.category_rules(raw).where(
        _c("category") != F.lit(rules.OTHER_CATEGORY)).select("main_category_code").distinct().collect())
    truth = {r["main_category_code"]: r["category"] for r in invoice.category_rules(raw).where(
        _c("main_category_code").isin(*codes)).select("main_category_code", "category").distinct().collect()}
    hits = total = 0
    for k in range(fold):
        hide = [c for i, c in enumerate(codes) if i % fold == k]
        got = suggest_categories(raw, hide).where(_c("main_category_code").isin(*hide)).collect()
        for r in got:
            total += 1
            hits += r["suggested_category"] == truth.get(r["main_category_code"])
    return hits / total if total else float("nan")
