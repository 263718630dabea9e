"""Reports around the invoice dashboard: checks, breakdowns and reconciliations.

Breakdowns of allocated revenue (per store and month, per seller, per month)
read the lines once. Lines are first summed per session and report key, split into
bundle, component (``P``) and ordinary revenue; the ratio of a session comes from a window
over those few rows, since a session's allocated component revenue is its ratio times its
component revenue. Money sums are exact (integer micro-units).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions import codes, money, rules
from tabulon.operators.latest import latest_per_key
from tabulon.plans import invoice
from tabulon.sources.batches import read_batches


def _c(name: str) -> Column:
    return F.col(name)


def _zero() -> Column:
    return F.lit(0).cast(money.MONEY)


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def _lines(raw: DataFrame) -> DataFrame:
    """Typed lines with flags and visit month, null customers included."""
    return invoice.with_line_flags(invoice.typed_lines(raw)).withColumn("month", _month(_c("enter_date")))


def _with_session_ratio(parts: DataFrame) -> DataFrame:
    """Add the allocation ratio of each row's session (null if none applies).

    ``parts`` are sums per session and report key, with the revenue of bundle lines in
    ``bundle_revenue`` and of component lines in ``component_revenue``.
    """
    session = Window.partitionBy("customerno", "date_tag")
    return parts.withColumn("ratio", money.ratio(
        F.sum("bundle_revenue").over(session), F.sum("component_revenue").over(session)))


def _allocated(lines: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Per session and ``keys``: bundle, component and eligible sums plus extra ``measures``.

    Adds ``allocated`` (eligible allocated revenue, nulls as 0) and ``lost`` (eligible
    component revenue whose ratio is null)."""
    rev = money.exact(F.coalesce(_c("revenue"), F.lit(0.0)))
    elig = _c("is_eligible")
    parts = _with_session_ratio(lines.groupBy("customerno", "date_tag", *keys).agg(
        F.sum(F.when(_c("is_bundle"), rev)).alias("bundle_revenue"),
        F.sum(F.when(_c("is_component"), rev)).alias("component_revenue"),
        F.sum(F.when(elig & _c("is_component"), rev)).alias("__ep"),
        F.sum(F.when(elig & ~_c("is_component"), rev)).alias("__eo"),
        *[expr.alias(name) for name, expr in measures.items()],
    ))
    comp = money.as_double(_c("__ep"))
    return parts.withColumns({
        "allocated": F.coalesce(_c("ratio") * comp, F.lit(0.0)) + F.coalesce(money.as_double(_c("__eo")), F.lit(0.0)),
        "lost": F.when(_c("ratio").isNull(), F.coalesce(_c("__ep"), _zero())).otherwise(_zero()),
    })


# --- checks -------------------------------------------------------------------

VALIDATION_CHECKS = ("null_customer", "null_revenue", "unknown_payment_tag", "unlisted_code")


def failed_checks() -> Column:
    """Names of the checks a raw line fails, as an array (empty when it passes)."""
    code, tier, tag = _c("main_category_code").cast("string"), _c("price_tag").cast("int"), _c("payment_tag")
    tests = {
        "null_customer": _c("customerno").isNull(),
        "null_revenue": money.clean(_c("revenue")).isNull(),
        "unknown_payment_tag": tag.isNotNull() & ~tag.isin(*[F.lit(t) for t in rules.KNOWN_PAYMENT_TAGS]),
        "unlisted_code": codes.category(code, tier) == F.lit(rules.OTHER_CATEGORY),
    }
    return F.filter(F.array(*[F.when(t, F.lit(name)) for name, t in tests.items()]), lambda x: x.isNotNull())


def invoice_extract_validation(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check an extract: (report, quarantine, lines).

    The report has one row per check, failing or not, with failing lines and
    their revenue (nulls as 0); a line can fail several checks. The quarantine
    holds each failing line with the names of its failed checks. The lines
    are passed on unchanged: validation only reports.
    """
    checked = raw.withColumn("failed_checks", failed_checks())
    rev = money.exact(F.coalesce(money.clean(_c("revenue")), F.lit(0.0)))
    counts = checked.agg(*[
        agg for name in VALIDATION_CHECKS for agg in (
            F.count_if(F.array_contains("failed_checks", name)).alias(f"n_{name}"),
            F.coalesce(F.sum(F.when(F.array_contains("failed_checks", name), rev)), _zero()).alias(f"r_{name}"),
        )
    ])
    report = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), _c(f"n_{name}").alias("lines"),
                 money.as_double(_c(f"r_{name}")).alias("revenue"))
        for name in VALIDATION_CHECKS
    ])).alias("r")).select("r.*")
    quarantine = checked.where(F.size("failed_checks") > 0)
    return report, quarantine, raw


def invoice_line_dedup(raw: DataFrame) -> DataFrame:
    """Exact repeats collapse to one row; rows differing in any column stay."""
    return raw.distinct()


def late_lines_by_month(raw: DataFrame) -> DataFrame:
    """Per visit month: lines, lines extracted after the month closed, their revenue."""
    month = _month(F.to_date(_c("enter_date")))
    closes = F.add_months(month, 1).cast("timestamp_ntz")
    late = _c("extracted_at") >= closes
    return raw.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        money.as_double(F.coalesce(F.sum(F.when(late, money.exact(F.coalesce(_c("revenue"), F.lit(0.0))))), _zero())).alias("late_revenue"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def session_key_collisions(raw: DataFrame) -> DataFrame:
    """Session numbers produced by more than one (customer, day tag) pair."""
    pairs = (
        raw.where(_c("customerno").isNotNull())
        .groupBy("customerno", "date_tag").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy(F.concat("customerno", "date_tag").alias("session_no"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("lines"))
        .where(_c("pairs") >= 2)
    )


CONFLICT_ATTRIBUTES = ("state", "gender", "age", "store_name", "name_surname")


def customer_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Customers whose lines hold two or more distinct values of an attribute,
    with the value the dashboard profile keeps (as text)."""
    lines = invoice.typed_lines(raw).where(_c("customerno").isNotNull())
    # Most lines of a customer agree, so few rows are left to be compared one attribute at a time.
    lines = lines.groupBy("customerno", *CONFLICT_ATTRIBUTES).agg(F.min(F.struct("session_no", "line_id")).alias("first")).select(
        "customerno", *CONFLICT_ATTRIBUTES, "first.*")
    stacked = lines.select(
        "customerno", "session_no", "line_id",
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"),
                     (_c(a) if a == "age" else F.lit(None).cast("int")).alias("number"),
                     _c(a).cast("string").alias("value"))
            for a in CONFLICT_ATTRIBUTES
        ])).alias("a"),
    ).select("customerno", "session_no", "line_id", "a.*").where(_c("value").isNotNull())
    order = F.struct("session_no", "line_id", "number", "value")
    return (
        stacked.groupBy("customerno", "attribute")
        .agg(F.count_distinct("value").alias("distinct_values"), F.min(order).getField("value").alias("chosen"))
        .where(_c("distinct_values") >= 2)
    )


# --- breakdowns -----------------------------------------------------------------

def store_month_category_revenue(raw: DataFrame) -> DataFrame:
    """Eligible allocated revenue and lines per store, visit month and category."""
    lines = _lines(raw).where(_c("customerno").isNotNull())
    keys = ["store_code", "month", "category"]
    part = _allocated(lines, keys, {"n": F.count_if(_c("is_eligible"))})
    return (
        part.where(_c("n") > 0).groupBy(*keys)
        .agg(F.sum("n").alias("lines"), money.fine_total(_c("allocated")).alias("revenue"))
    )


def store_day_revenue(raw: DataFrame) -> DataFrame:
    """Eligible allocated revenue per known store and visit day, all categories together."""
    lines = _lines(raw).where(_c("customerno").isNotNull()).withColumn("day", _c("enter_date"))
    part = _allocated(lines, ["store_code", "day"], {"n": F.count_if(_c("is_eligible"))})
    return part.where((_c("n") > 0) & _c("store_code").isNotNull()).groupBy("store_code", "day").agg(
        money.fine_total(_c("allocated")).alias("revenue"))


def seller_category_revenue(raw: DataFrame) -> DataFrame:
    """Eligible allocated revenue, lines and customers per sales person and category."""
    lines = _lines(raw).where(_c("customerno").isNotNull())
    keys = ["seller_name", "category"]
    part = _allocated(lines, keys, {"n": F.count_if(_c("is_eligible"))})
    return (
        part.where(_c("n") > 0).groupBy(*keys)
        .agg(F.count_distinct("customerno").alias("customers"), F.sum("n").alias("lines"),
             money.fine_total(_c("allocated")).alias("revenue"))
    )


def uncategorised_codes(raw: DataFrame) -> DataFrame:
    """Codes that fall into ``Other``, with lines, customers, price tags and revenue."""
    lines = _lines(raw).where(_c("category") == F.lit(rules.OTHER_CATEGORY))
    return lines.groupBy("main_category_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customerno").alias("customers"),
        F.count_distinct("price_tag").alias("price_tags"),
        money.as_double(money.sum_or_zero(_c("revenue"))).alias("revenue"),
    )


def vanished_component_revenue(raw: DataFrame) -> DataFrame:
    """Sessions whose component revenue the allocation drops, and why."""
    s = invoice.session_aggregates(invoice.customer_lines(raw))
    return s.where(_c("ratio").isNull() & (_c("component_lines") > 0)).select(
        "customerno", "date_tag",
        F.when(_c("bundle_sum").isNull(), F.lit("no_bundle")).otherwise(F.lit("zero_components")).alias("reason"),
        _c("component_lines").alias("p_lines"),
        money.as_double(_c("component_sum")).alias("lost_revenue"),
    )


def revenue_reconciliation(raw: DataFrame) -> DataFrame:
    """Per visit month: raw revenue split into dashboard, bundle, excluded, lost and dropped revenue."""
    lines = _lines(raw)
    rev = money.exact(F.coalesce(_c("revenue"), F.lit(0.0)))
    known = _c("customerno").isNotNull()
    part = _allocated(lines, ["month"], {
        "raw": F.sum(rev),
        "dropped": F.sum(F.when(~known, rev)),
        "excluded": F.sum(F.when(known & ~_c("is_bundle") & codes.is_excluded_tag(_c("payment_tag")), rev)),
    })
    known_part = _c("customerno").isNotNull()
    return part.groupBy("month").agg(*[
        money.as_double(F.coalesce(F.sum(expr), _zero())).alias(name) for name, expr in {
            "raw_revenue": _c("raw"),
            "dropped_revenue": _c("dropped"),
            "bundle_revenue": F.when(known_part, _c("bundle_revenue")),
            "excluded_revenue": _c("excluded"),
            "lost_revenue": F.when(known_part, _c("lost")),
        }.items()
    ], F.coalesce(money.fine_total(F.when(known_part, _c("allocated"))), F.lit(0.0)).alias("dashboard_revenue"))


def bundle_uptake_by_store_month(raw: DataFrame) -> DataFrame:
    """Per store and visit month: bundle lines and revenue against the component lines they replace."""
    lines = _lines(raw).where(_c("customerno").isNotNull())
    rev = money.exact(F.coalesce(_c("revenue"), F.lit(0.0)))
    keys = ["store_code", "month"]
    part = lines.groupBy("customerno", "date_tag", *keys).agg(
        F.count_if(_c("is_bundle")).alias("bundle_lines"),
        F.sum(F.when(_c("is_bundle"), rev)).alias("bundle_revenue"),
        F.count_if(_c("is_component")).alias("component_lines"),
        F.sum(F.when(_c("is_component"), rev)).alias("component_revenue"),
    ).where((_c("bundle_lines") > 0) | (_c("component_lines") > 0))
    allocated = F.coalesce(_c("ratio") * money.as_double(_c("component_revenue")), F.lit(0.0))
    return _with_session_ratio(part).groupBy(*keys).agg(
        F.sum("bundle_lines").alias("bundle_lines"),
        money.as_double(F.coalesce(F.sum("bundle_revenue"), _zero())).alias("bundle_revenue"),
        F.sum("component_lines").alias("component_lines"),
        money.as_double(F.coalesce(F.sum("component_revenue"), _zero())).alias("component_revenue"),
        money.fine_total(allocated).alias("allocated_revenue"),
    )


# --- versions and changes -------------------------------------------------------

def dashboard_changes_since(raw: DataFrame, cutoff: str, rel_tol: float = 1e-9) -> DataFrame:
    """Customers whose dashboard row is new or different once lines extracted at or
    after ``cutoff`` (``yyyy-MM-dd HH:mm:ss``) are included.

    Lines are summed once per session, apart for both sides of the cut-off. The earlier
    sums then count towards both dashboards, the later ones only towards the new one.
    """
    lines = invoice.customer_lines(raw, rules.OPERATION).withColumn(
        "is_new", ~F.coalesce(_c("extracted_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)))
    parts = lines.groupBy("customerno", "date_tag", "is_new").agg(
        *invoice.session_measures(), *invoice.session_profile())
    versions = F.when(_c("is_new"), F.array(F.lit("after"))).otherwise(F.array(F.lit("before"), F.lit("after")))
    sessions = parts.withColumn("version", F.explode(versions)).groupBy("customerno", "date_tag", "version").agg(
        *invoice.merged_sessions(parts.columns[3:]))
    row = F.struct(*invoice.DASHBOARD_COLUMNS[1:])
    both = invoice.dashboard_from_sessions(sessions, ["version"]).groupBy("customerno").agg(
        F.max(F.when(_c("version") == "before", row)).alias("before"),
        F.max(F.when(_c("version") == "after", row)).alias("after"))
    same = F.lit(True)
    for col in invoice.DASHBOARD_COLUMNS[1:]:
        a, b = F.col(f"after.{col}"), F.col(f"before.{col}")
        equal = a.eqNullSafe(b)
        if col in invoice.CATEGORY_COLUMNS.values():
            equal |= F.coalesce(F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        same &= equal
    return both.select(
        "customerno", F.when(_c("before").isNull(), F.lit("added")).when(~same, F.lit("changed")).alias("change"),
    ).where(_c("change").isNotNull())


def latest_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: its latest extraction."""
    return latest_per_key(lines, ["line_id"], "extracted_at")


def current_lines(spark: SparkSession, extracts_path: str) -> DataFrame:
    """The current lines from a table of extracts (``sources.batches``), merged in any order."""
    return latest_lines(read_batches(spark, extracts_path))


def line_history(extracts: DataFrame) -> DataFrame:
    """Every version of each line, with the time from which and the time until which it was current.

    ``extracts`` may repeat and come in any order. Extractions in a row that agree in all other
    columns are one version, so a late one can split a version that was read before.
    """
    by_time = Window.partitionBy("line_id").orderBy("extracted_at")
    values = F.struct(*[c for c in extracts.columns if c not in ("line_id", "extracted_at")])
    changed = F.lag("extracted_at").over(by_time).isNull() | ~F.lag(values).over(by_time).eqNullSafe(values)
    versions = extracts.withColumn("__changed", changed).where("__changed").drop("__changed")
    return versions.withColumn("valid_to", F.lead("extracted_at").over(by_time)).withColumnRenamed("extracted_at", "valid_from").select(
        *[c for c in extracts.columns if c != "extracted_at"], "valid_from", "valid_to")


def lines_known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The lines of ``line_history`` as they were known at ``moment``."""
    return history.where((_c("valid_from") <= moment) & (_c("valid_to").isNull() | (_c("valid_to") > moment))).drop("valid_from", "valid_to")
