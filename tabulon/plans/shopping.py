"""How customers shop: codes bought together, returning customers, billed against listed prices.

All reports take the current lines, one row per ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions import codes
from tabulon.operators.as_of import latest_entry

PRICED_LINE_COLUMNS = ("line_id", "main_category_code", "store_code", "enter_date", "price_no_discount", "revenue")


def bundle_candidates(lines: DataFrame) -> DataFrame:
    """Per pair of product codes: the invoices that hold both, and how much more often than by chance.

    Bundle lines and lines without an invoice or code are left out. Invoices with the same
    codes are counted together before pairs are made, so the pairs grow with the kinds of
    baskets, not with the invoices.
    """
    code, tier = F.col("main_category_code").cast("string"), F.col("price_tag").cast("int")
    baskets = (
        lines.where(F.col("invoiceno").isNotNull() & code.isNotNull() & ~codes.is_bundle(code, tier))
        .groupBy("invoiceno").agg(F.array_sort(F.collect_set(code)).alias("codes"))
        .groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    )
    singles = baskets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n"))
    later = F.transform("codes", lambda a, i: F.transform(
        F.slice("codes", i + 2, F.size("codes")), lambda b: F.struct(a.alias("code_a"), b.alias("code_b"))))
    pairs = baskets.select(F.explode(F.flatten(later)).alias("pair"), "n").groupBy("pair.code_a", "pair.code_b").agg(
        F.sum("n").alias("baskets"))
    everything = baskets.agg(F.sum("n")).scalar()
    return (
        pairs.join(singles.select(F.col("code").alias("code_a"), F.col("n").alias("baskets_a")), "code_a")
        .join(singles.select(F.col("code").alias("code_b"), F.col("n").alias("baskets_b")), "code_b")
        .select("code_a", "code_b", "baskets", "baskets_a", "baskets_b",
                (F.col("baskets").cast("double") * everything / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
                .alias("lift"))
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of first visit and months since: how many of the customers won then visit.

    Lines shrink to one row per customer and month before they are gathered by customer.
    """
    visits = lines.where(F.col("customerno").isNotNull()).select(
        "customerno", F.trunc("enter_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customerno"))
    later = F.months_between("month", "cohort").cast("int")
    counts = visits.withColumn("cohort", first).groupBy("cohort", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"))
    won = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_customers", won).select(
        "cohort", "months_later", "cohort_customers", "customers",
        (F.col("customers") / F.col("cohort_customers")).alias("retention"))


def price_at_visit(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Every line with the price-list entry in force for its code and store at the visit; null if none.

    Entries without a date or price are ignored; of several with the same date, the
    greatest ``price_id`` counts.
    """
    entries = prices.where(F.col("price").isNotNull()).select(
        F.col("product_code").alias("main_category_code"), "store_code", "date", "price_id", "price", "list_price", "currency")
    priced = latest_entry(lines.select(*PRICED_LINE_COLUMNS), entries, ["main_category_code", "store_code"],
                          "enter_date", ["date", "price_id"])
    return priced.select(*PRICED_LINE_COLUMNS, "entry.price_id", "entry.price", "entry.list_price", "entry.currency")
