"""Invoice unbundling: from billed lines to one dashboard row per customer.

A session is one customer on one ``date_tag``. Its bundle revenue (bundle
lines) is spread pro rata over its component lines (payment tag ``P``); every
other line keeps its own revenue. Eligible lines (not bundles, tag not ``M``,
``S`` or ``X``) are then summed per customer and product category.

Plan shape for the dashboard, chosen for skewed customers (a walk-in account
can hold a tenth of all lines):

* one hash aggregate per session with a map-side partial step, carrying per
  category the component and ordinary revenue of eligible lines,
* a second hash aggregate per customer over those session rows,
* one aggregate per customer for the profile columns,
* a join of the two per-customer results, which are already partitioned
  alike.

No raw line is ever shuffled by customer alone, so no task receives a hot
customer's lines. Money is summed exactly (see ``tabulon.functions.money``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions import codes, money, rules
from tabulon.operators.first_value import first_key, first_non_null

PROFILE_COLUMNS = (
    "session_no", "state", "gender", "age", "store_code", "store_name", "operation",
    "name_surname", "seller_name", "enter_date", "leave_date",
)
CATEGORY_COLUMNS = {c: c.lower() for c in rules.CATEGORIES}
DASHBOARD_COLUMNS = (
    ("customerno",) + PROFILE_COLUMNS
    + ("seller_fee_includes", "depot_fee_includes")
    + tuple(CATEGORY_COLUMNS[c] for c in rules.CATEGORIES)
)
NORMALIZED_COLUMNS = (
    "line_id", "customerno", "date_tag", "session_no", "main_category_code", "price_tag",
    "payment_tag", "revenue", "enter_date", "leave_date", "age", "state", "gender",
    "store_code", "store_name", "name_surname", "seller_name",
)


def _c(name: str) -> Column:
    return F.col(name)


def _strict_int(text: Column) -> Column:
    """Text to int; text that is not an integer stops the job."""
    value = text.try_cast("int")
    return F.when(text.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit("price_tag is not an integer: "), text))).otherwise(value)


def typed_lines(raw: DataFrame, operation: str | None = None) -> DataFrame:
    """Cast an extract (typed or all-text) to the working schema.

    A ``price_tag`` given as text must be an integer: ``'25.0'`` fails the
    job instead of being guessed, in any session; a null passes. ``operation``
    is taken from the input when present, else from the argument.
    """
    cols = {c.lower() for c in raw.columns}
    tag_type = {f.name.lower(): f.dataType.typeName() for f in raw.schema.fields}.get("price_tag")
    customer = _c("customerno").cast("string")
    date_tag = _c("date_tag").cast("string")
    enter = _c("enter_date").cast("timestamp_ntz")
    birth = _c("birth_date").cast("timestamp_ntz")
    if "operation" in cols:
        op = _c("operation").cast("string")
    else:
        op = F.lit(operation).cast("string")
    extracted = (
        _c("extracted_at").cast("timestamp_ntz") if "extracted_at" in cols
        else F.lit(None).cast("timestamp_ntz")
    )
    return raw.select(
        _c("line_id").cast("bigint").alias("line_id"),
        customer.alias("customerno"),
        date_tag.alias("date_tag"),
        F.concat(customer, date_tag).alias("session_no"),
        _c("main_category_code").cast("string").alias("main_category_code"),
        (_strict_int(_c("price_tag")) if tag_type == "string" else _c("price_tag").cast("int")).alias("price_tag"),
        _c("payment_tag").cast("string").alias("payment_tag"),
        _c("revenue").cast("double").alias("revenue"),
        F.to_date(enter).alias("enter_date"),
        F.to_date(_c("leave_date").cast("timestamp_ntz")).alias("leave_date"),
        (F.year(enter) - F.year(birth)).cast("int").alias("age"),
        _c("state").cast("string").alias("state"),
        _c("gender").cast("string").alias("gender"),
        _c("store_code").cast("string").alias("store_code"),
        codes.recode_store_name(_c("store_name").cast("string")).alias("store_name"),
        _c("name_surname").cast("string").alias("name_surname"),
        _c("seller_name").cast("string").alias("seller_name"),
        op.alias("operation"),
        enter.alias("enter_time"),
        extracted.alias("extracted_at"),
    )


def invoice_normalize(raw: DataFrame) -> DataFrame:
    """Typed lines with session number, age and the recoded store name."""
    return typed_lines(raw).select(*NORMALIZED_COLUMNS)


def with_line_flags(lines: DataFrame) -> DataFrame:
    """Add ``is_bundle``, ``category``, ``is_component`` and ``is_eligible``."""
    code, tier, tag = _c("main_category_code"), _c("price_tag"), _c("payment_tag")
    return (
        lines.withColumn("is_bundle", codes.is_bundle(code, tier))
        .withColumn("category", codes.category(code, tier))
        .withColumn("is_component", codes.is_component(tag))
        .withColumn("is_eligible", codes.is_eligible(_c("is_bundle"), tag))
    )


def bundle_flag(raw: DataFrame) -> DataFrame:
    """Each line with ``is_bundle``: codes 115/129/147/161, or 44 at price tag 25 and up."""
    lines = typed_lines(raw)
    return lines.select(
        "line_id", "customerno", "date_tag", "main_category_code", "price_tag",
        codes.is_bundle(_c("main_category_code"), _c("price_tag")).alias("is_bundle"),
    )


def category_rules(raw: DataFrame) -> DataFrame:
    """Each line with its product category."""
    lines = typed_lines(raw)
    return lines.select(
        "line_id", "main_category_code", "price_tag",
        codes.category(_c("main_category_code"), _c("price_tag")).alias("category"),
    )


def customer_lines(raw: DataFrame, operation: str | None = None) -> DataFrame:
    """Typed lines of known customers with their bundle, category, component and eligibility flags."""
    return with_line_flags(typed_lines(raw, operation).where(_c("customerno").isNotNull()))


def session_measures() -> list[Column]:
    """Per-session aggregates: bundle and component revenue, fee flags and, per
    category, the eligible component revenue, eligible ordinary revenue and the
    number of eligible lines. All are sums, counts or maxima, so partial
    results merge in any order (batch partial aggregation, streaming state)."""
    rev = _c("revenue")
    bundle, comp, elig, cat = _c("is_bundle"), _c("is_component"), _c("is_eligible"), _c("category")
    aggs = [
        money.exact_sum(F.when(bundle, F.coalesce(rev, F.lit(0.0)))).alias("bundle_sum"),
        money.exact_sum(F.when(comp, F.coalesce(rev, F.lit(0.0)))).alias("component_sum"),
        F.count(F.when(bundle, 1)).alias("bundle_lines"),
        F.count(F.when(comp, 1)).alias("component_lines"),
        F.max(codes.is_seller_fee(_c("main_category_code"), _c("price_tag"))).alias("seller_fee"),
        F.max(codes.is_depot_fee(_c("main_category_code"))).alias("depot_fee"),
    ]
    for c in rules.CATEGORIES:
        in_cat = elig & (cat == F.lit(c))
        aggs += [
            money.exact_sum(F.when(in_cat & comp, F.coalesce(rev, F.lit(0.0)))).alias(f"ep_{c}"),
            money.exact_sum(F.when(in_cat & ~comp, F.coalesce(rev, F.lit(0.0)))).alias(f"eo_{c}"),
            F.count(F.when(in_cat, 1)).alias(f"en_{c}"),
        ]
    return aggs


def session_profile() -> list[Column]:
    """Per-session first known value of each profile attribute, kept with its
    ordering key (session number, line id, value) so sessions merge by ``min``."""
    order = [_c("session_no"), _c("line_id")]
    return [first_key(_c(a), order).alias(f"first_{a}") for a in PROFILE_COLUMNS if a != "session_no"]


def with_ratio(sessions: DataFrame) -> DataFrame:
    """Add each session's allocation ratio: bundle revenue over component revenue."""
    return sessions.withColumn("ratio", money.ratio(_c("bundle_sum"), _c("component_sum")))


def session_aggregates(lines: DataFrame) -> DataFrame:
    """Per session: ``session_measures`` and the allocation ratio."""
    return with_ratio(lines.groupBy("customerno", "date_tag").agg(*session_measures()))


def merged_sessions(measures: Sequence[str]) -> list[Column]:
    """Aggregates that merge rows of one session, each with ``session_measures`` and ``session_profile``."""
    return [
        (F.min(m) if m.startswith("first_") else F.max(m) if m.endswith("_fee") else F.sum(m)).alias(m)
        for m in measures
    ]


def dashboard_from_sessions(sessions: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """The dashboard from per-session rows carrying ``session_measures`` and ``session_profile``.

    With columns in ``apart``, one dashboard for each of their values.
    """
    amounts = _session_category_amounts(
        with_ratio(sessions), extra=[*apart, *[f"first_{a}" for a in PROFILE_COLUMNS[1:]]])
    return amounts.groupBy("customerno", *apart).agg(
        F.min(F.concat("customerno", "date_tag")).alias("session_no"),
        *[F.min(f"first_{a}").getField("v").alias(a) for a in PROFILE_COLUMNS[1:]],
        codes.yes_no(F.max("seller_fee")).alias("seller_fee_includes"),
        codes.yes_no(F.max("depot_fee")).alias("depot_fee_includes"),
        *[money.fine_total(_c(c)).alias(CATEGORY_COLUMNS[c]) for c in rules.CATEGORIES],
    ).select(*apart, *DASHBOARD_COLUMNS)


def session_bundle_ratio(raw: DataFrame) -> DataFrame:
    """Per session with a bundle or a ``P`` line: bundle revenue, component revenue, ratio."""
    s = session_aggregates(customer_lines(raw))
    return s.where(_c("bundle_lines") + _c("component_lines") > 0).select(
        "customerno", "date_tag",
        F.concat("customerno", "date_tag").alias("session_no"),
        money.as_double(_c("bundle_sum")).alias("bundle_revenue"),
        money.as_double(_c("component_sum")).alias("component_revenue"),
        "ratio",
    )


def _session_ratios(lines: DataFrame) -> DataFrame:
    """Ratio per session that has component lines (the only lines that need it)."""
    rev = F.coalesce(_c("revenue"), F.lit(0.0))
    return (
        lines.groupBy("customerno", "date_tag")
        .agg(
            money.exact_sum(F.when(_c("is_bundle"), rev)).alias("b"),
            money.exact_sum(F.when(_c("is_component"), rev)).alias("p"),
        )
        .where(_c("p").isNotNull())
        .select("customerno", "date_tag", money.ratio(_c("b"), _c("p")).alias("ratio"))
    )


def unbundle_revenue(raw: DataFrame) -> DataFrame:
    """Each line of a known customer with ``allocated_revenue``.

    Only component lines need their session's ratio, so only they are joined
    to the per-session ratios; all other lines keep their revenue and are never
    shuffled. A component in a session without a bundle, or whose components
    sum to zero, gets null.
    """
    lines = customer_lines(raw)
    cols = ["line_id", "customerno", "date_tag", "payment_tag", "revenue"]
    comp = lines.where(_c("is_component"))
    ratios = _session_ratios(lines)
    allocated = (
        comp.select(*cols)
        .join(ratios, ["customerno", "date_tag"], "left")
        .select(*cols, (_c("revenue") * _c("ratio")).alias("allocated_revenue"))
    )
    plain = lines.where(~_c("is_component")).select(*cols, _c("revenue").alias("allocated_revenue"))
    return allocated.unionByName(plain)


def _session_category_amounts(sessions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per session and category: allocated eligible revenue (nulls as 0), or
    null when the session has no eligible line of that category."""
    out = [_c("customerno"), _c("date_tag"), _c("seller_fee"), _c("depot_fee"), *[_c(e) for e in extra or []]]
    for c in rules.CATEGORIES:
        allocated = F.coalesce(_c("ratio") * money.as_double(_c(f"ep_{c}")), F.lit(0.0))
        ordinary = F.coalesce(money.as_double(_c(f"eo_{c}")), F.lit(0.0))
        out.append(F.when(_c(f"en_{c}") > 0, allocated + ordinary).alias(c))
    return sessions.select(*out)


def _customer_amounts(lines: DataFrame) -> DataFrame:
    amounts = _session_category_amounts(session_aggregates(lines))
    return amounts.groupBy("customerno").agg(
        F.max("seller_fee").alias("seller_fee"),
        F.max("depot_fee").alias("depot_fee"),
        *[money.fine_total(_c(c)).alias(CATEGORY_COLUMNS[c]) for c in rules.CATEGORIES],
    )


def category_revenue(raw: DataFrame) -> DataFrame:
    """Per customer, allocated revenue of eligible lines in each of the five categories."""
    return _customer_amounts(customer_lines(raw)).select(
        "customerno", *[CATEGORY_COLUMNS[c] for c in rules.CATEGORIES]
    )


def customer_fee_flags(raw: DataFrame) -> DataFrame:
    """Per customer, ``YES``/``NO`` for any seller-fee line and any depot-fee line."""
    lines = typed_lines(raw).where(_c("customerno").isNotNull())
    code, tier = _c("main_category_code"), _c("price_tag")
    return lines.groupBy("customerno").agg(
        codes.yes_no(F.max(codes.is_seller_fee(code, tier))).alias("seller_fee_includes"),
        codes.yes_no(F.max(codes.is_depot_fee(code))).alias("depot_fee_includes"),
    )


def _profile(lines: DataFrame) -> DataFrame:
    order = [_c("session_no"), _c("line_id")]
    return lines.groupBy("customerno").agg(
        F.min("session_no").alias("session_no"),
        *[first_non_null(_c(a), order, a) for a in PROFILE_COLUMNS if a != "session_no"],
    )


def customer_profile(raw: DataFrame, operation: str = rules.OPERATION) -> DataFrame:
    """Per customer, the first known value of each profile attribute, ordered by
    session number, line id and the value itself."""
    lines = typed_lines(raw, operation).where(_c("customerno").isNotNull())
    return _profile(lines).select("customerno", *PROFILE_COLUMNS)


def customer_dashboard(raw: DataFrame, operation: str = rules.OPERATION) -> DataFrame:
    """One row per customer: profile, fee flags and unbundled revenue per category."""
    lines = customer_lines(raw, operation)
    profile = _profile(lines)
    amounts = _customer_amounts(lines)
    return profile.join(amounts, "customerno", "left").select(
        "customerno", *PROFILE_COLUMNS,
        codes.yes_no(F.coalesce(_c("seller_fee"), F.lit(False))).alias("seller_fee_includes"),
        codes.yes_no(F.coalesce(_c("depot_fee"), F.lit(False))).alias("depot_fee_includes"),
        *[CATEGORY_COLUMNS[c] for c in rules.CATEGORIES],
    )
