"""Who the customers are: segments to address, numbers that belong to one person, and what is bought next."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions import codes, rules
from tabulon.operators.components import connected_components
from tabulon.operators.ranks import rank_scores
from tabulon.plans import invoice
from tabulon.session import ship_package
from tabulon.sources.staging import staged

SCORES = 5
FOLLOW_ON_DAYS = 30
#: Single-character edits by which the names of one person may differ.
NAME_EDITS = 2
PLACEHOLDER_BIRTH_YEAR = 1900


def customer_segments(lines: DataFrame) -> DataFrame:
    """Per customer: last visit, days with visits, allocated revenue, and a score from 1 to 5 for each."""
    day = F.to_date("enter_date")
    # One row per customer and day first, so that a customer with very many lines is no hot key.
    visits = lines.where(F.col("customerno").isNotNull()).select("customerno", day.alias("day")).distinct().groupBy("customerno").agg(
        F.max("day").alias("last_visit"), F.count("day").alias("visit_days"))
    amounts = [F.coalesce(F.col(name), F.lit(0.0)) for name in invoice.CATEGORY_COLUMNS.values()]
    revenue = invoice.category_revenue(lines).select("customerno", sum(amounts[1:], amounts[0]).alias("revenue"))
    customers = staged(visits.join(revenue, "customerno").withColumn("rounded", F.round("revenue", 2)), "customer-values")
    return customers.select(
        "customerno", "last_visit", "visit_days", "revenue",
        *[rank_scores(customers, value, "customerno", SCORES).alias(f"{name}_score")
          for name, value in (("recency", "last_visit"), ("frequency", "visit_days"), ("revenue", "rounded"))])


def category_follow_on(lines: DataFrame, days: int = FOLLOW_ON_DAYS) -> DataFrame:
    """Per ordered pair of categories: customers who buy from the first, and those who buy from the next 1 to ``days`` days later."""
    category = codes.category(F.col("main_category_code").cast("string"), F.col("price_tag").cast("int"))
    bought = lines.where(F.col("customerno").isNotNull()).select(
        "customerno", F.unix_date(F.to_date("enter_date")).alias("day"), category.alias("category")).distinct()
    before = Window.partitionBy("customerno").orderBy("day").rangeBetween(-days, -1)
    recent = bought.select("customerno", "category", *[
        F.coalesce(F.max(F.col("category") == name).over(before), F.lit(False)).alias(f"after_{name}") for name in rules.CATEGORIES])
    pairs = [(first, next_) for first in rules.CATEGORIES for next_ in rules.CATEGORIES if first != next_]
    customers = recent.groupBy("customerno").agg(
        *[F.max(F.col("category") == name).alias(f"buys_{name}") for name in rules.CATEGORIES],
        *[F.max((F.col("category") == next_) & F.col(f"after_{first}")).alias(f"{first}_{next_}") for first, next_ in pairs])
    counts = customers.agg(*[F.count_if(name).alias(name) for name in customers.columns[1:]])
    rows = F.explode(F.array(*[
        F.struct(F.lit(first).alias("first_category"), F.lit(next_).alias("next_category"), F.col(f"buys_{first}").alias("buyers"),
                 F.col(f"{first}_{next_}").alias("followers")) for first, next_ in pairs]))
    return counts.select(rows.alias("pair")).select("pair.*", F.try_divide("pair.followers", "pair.buyers").alias("share"))


def _composed_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with ``name_surname`` in composed Unicode form, which Spark has no function for."""
    for batch in batches:
        at = batch.schema.get_field_index("name_surname")
        yield batch.set_column(at, "name_surname", pc.utf8_normalize(batch.column(at), "NFC"))


def comparable_name(name: Column) -> Column:
    """A name in composed form, without regard to case, to dotted and dotless i, and to the amount of white space."""
    one_i = F.lower(F.translate(name, "İIı", "iii"))
    return F.trim(F.regexp_replace(one_i, r"(?U)\s+", " "))


def customer_duplicates(lines: DataFrame, edits: int = NAME_EDITS) -> DataFrame:
    """Customer numbers that likely belong to one person: the same birth day and names at most ``edits`` edits apart.

    Every different name of a birth day is compared only with names that share a part of it at
    nearly the same place: of ``edits + 1`` parts, an edit spares at least one.
    """
    known = lines.where(F.col("customerno").isNotNull() & (F.year("birth_date") != PLACEHOLDER_BIRTH_YEAR)).select(
        "customerno", F.to_date("birth_date").alias("born"), "name_surname").where("name_surname is not null").distinct()
    ship_package(lines.sparkSession)
    named = known.mapInArrow(_composed_names, known.schema).select(
        "customerno", "born", comparable_name(F.col("name_surname")).alias("name")).where("name != ''")
    people = staged(named.distinct(), "customer-names")
    # The smallest number stands for all that share a name and birth day.
    first = staged(people.groupBy("born", "name").agg(F.min("customerno").alias("first")), "people")
    same = people.join(first, ["born", "name"]).select(F.col("customerno").alias("a"), F.col("first").alias("b"))

    parts = first.select("*", F.explode(_own_parts(F.col("name"), edits)).alias("part"))
    probes = first.select("*", F.explode(_parts_of_similar(F.col("name"), edits)).alias("part"))
    pairs = parts.alias("p").join(probes.alias("q"), ["born", "part"]).where(F.col("p.name") != F.col("q.name")).select(
        F.col("p.name").alias("name"), F.col("q.name").alias("other"), F.col("p.first").alias("a"), F.col("q.first").alias("b"))
    similar = pairs.where(F.levenshtein("name", "other", edits) >= 0).select("a", "b")
    groups = staged(connected_components(same.unionByName(similar).where("a != b")), "customer-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("customer_numbers"))
    return groups.join(sizes, "component").select(F.col("node").alias("customerno"), F.col("component").alias("person"), "customer_numbers")


def _cut(length: Column, edits: int, part: Column) -> Column:
    """Where a part of a name of ``length`` characters begins."""
    return F.floor(length * part / (edits + 1)).cast("int")


def _own_parts(name: Column, edits: int) -> Column:
    """The parts of a name, each with its number and the length of the name."""
    length = F.char_length(name)
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda part: F.struct(
        length.alias("length"), part.alias("number"),
        F.substring(name, _cut(length, edits, part) + 1, _cut(length, edits, part + 1) - _cut(length, edits, part)).alias("text")))


def _parts_of_similar(name: Column, edits: int) -> Column:
    """The parts that names up to ``edits`` characters shorter could have in common with a name, at shifted places."""
    length = F.char_length(name)
    lengths = F.sequence(F.greatest(length - edits, F.lit(1)), length)
    numbers, shifts = F.sequence(F.lit(0), F.lit(edits)), F.sequence(F.lit(-edits), F.lit(edits))
    found = F.flatten(F.transform(lengths, lambda other: F.flatten(F.transform(numbers, lambda part: F.transform(
        F.filter(shifts, lambda shift: _cut(other, edits, part) + shift >= 0), lambda shift: F.struct(
            other.alias("length"), part.alias("number"),
            F.substring(name, _cut(other, edits, part) + shift + 1, _cut(other, edits, part + 1) - _cut(other, edits, part)).alias("text")))))))
    return F.array_distinct(found)
