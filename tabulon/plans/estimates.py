"""Cheap estimates: distinct counts and quantiles from mergeable sketches.

Both sketches aggregate map-side and merge after the shuffle, so no group's
values are gathered in one place.

Distinct counts use the HLL sketch of Apache DataSketches (``hll_sketch_agg``)
with 2^14 registers, about 0.8% relative standard error. Unlike HyperLogLog++,
it keeps small groups as an exact list of hash coupons, so a group of a dozen
customers is not undercounted by a register collision; a bound such as 5% then
holds for small and large groups alike.

Quantiles use Spark's percentile sketch with accuracy 10,000, a rank error of
at most 0.01% of the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.plans import invoice, transfusion

SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _c(name: str) -> Column:
    return F.col(name)


def _distinct_estimate(column: str) -> Column:
    """Estimated number of distinct non-null values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K))


def approx_patients_per_hospital(transfusions: DataFrame) -> DataFrame:
    """Per hospital: rows and an estimate of distinct patient numbers."""
    rows = transfusion.with_hospital(transfusions)
    return rows.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("row_count"),
        _distinct_estimate("patient_id").alias("patients_estimate"),
    )


def approx_customers_per_store_month(raw: DataFrame) -> DataFrame:
    """Per store and visit month: lines of known customers and an estimate of distinct customers."""
    lines = invoice.typed_lines(raw).where(_c("customerno").isNotNull())
    return lines.groupBy("store_code", F.trunc("enter_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _distinct_estimate("customerno").alias("customers_estimate"),
    )


def daily_customer_sketches(raw: DataFrame) -> DataFrame:
    """Per store and visit day: a sketch of its customers, to be stored once and merged for any period."""
    lines = invoice.typed_lines(raw).where(_c("customerno").isNotNull())
    return lines.groupBy("store_code", _c("enter_date").alias("day")).agg(
        F.hll_sketch_agg("customerno", SKETCH_LG_K).alias("customers"))


def customers_between(sketches: DataFrame, first: Column, last: Column) -> DataFrame:
    """Per store: estimated distinct customers from the ``first`` to the ``last`` day, from daily sketches."""
    return sketches.where(_c("day").between(first, last)).groupBy("store_code").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"))


ACTIVE_MONTHS = (1, 3, 12)


def active_customers(sketches: DataFrame) -> DataFrame:
    """Per store and month: estimated distinct customers of the 1, 3 and 12 months that end with it.

    Customers cannot be added up over months, but their sketches merge. Months after the last
    visit to any store are left out; at the start of the data a period holds what there is.
    """
    months = sketches.groupBy("store_code", F.trunc("day", "month").alias("month")).agg(
        F.hll_union_agg("customers").alias("customers"))
    last = months.agg(F.max("month")).scalar()
    counted = months.select("store_code", "customers", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(max(ACTIVE_MONTHS) - 1)), lambda i: F.add_months("month", i))).alias("age", "month"))
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(_c("age") < n, _c("customers")))) for n in ACTIVE_MONTHS]
    return counted.where(_c("month") <= last).groupBy("store_code", "month").agg(*[
        F.coalesce(estimate, F.lit(0)).alias(f"customers_{n}m") for n, estimate in zip(ACTIVE_MONTHS, merged)])


def revenue_quantiles_by_category(raw: DataFrame) -> DataFrame:
    """Per category: line count and approximate quartiles and 95th percentile of revenue."""
    lines = invoice.with_line_flags(invoice.typed_lines(raw)).where(_c("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    return lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "category", "lines", *[_c("q").getItem(i).alias(n) for i, n in enumerate(["q25", "q50", "q75", "q95"])]
    )


QUANTILE_LABS = ("hgb", "plt", "inr")


def lab_value_quantiles(transfusions: DataFrame) -> DataFrame:
    """Per hospital and lab (HGB, PLT, INR): value count and approximate quartiles."""
    detail = transfusion.lab_detail(transfusions)
    values = detail.select(
        "hospital",
        F.explode(F.array(*[F.struct(F.lit(lab).alias("lab"), _c(lab).alias("value")) for lab in QUANTILE_LABS])).alias("v"),
    ).select("hospital", "v.lab", "v.value").where(_c("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return values.groupBy("hospital", "lab").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "hospital", "lab", "n", *[_c("q").getItem(i).alias(n) for i, n in enumerate(["q25", "q50", "q75"])]
    )
