"""Rows that differ between two stored tables, found by comparing hashes from the top down.

A table is stored with a small table of hashes: its rows fall into parts, such as months, and
each part into leaves by the hash of the key. Two tables are compared by their leaves'
hashes first. Rows of a file lie in the order of parts, so Parquet skips the parts without a differing
leaf, and only rows of differing leaves are shuffled and compared. The work grows with
what changed and not with what is stored.

Keys are unique and not null within a table. Rows that are equal in all columns do not differ,
wherever they are stored; two nulls are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAVES = 256
_PLACE = ["__part", "__leaf"]


def store_hashed(rows: DataFrame, path: str, key: str, part: Column, leaves: int = LEAVES) -> None:
    """Write ``rows`` and their hashes to ``path``.

    ``part`` is what changes stay together in, such as a month, with at most some thousands of
    values. Tables to compare need the same ``leaves``. Rows stay in the partitions they come in.
    """
    placed = rows.withColumn("__part", F.coalesce(part.cast("string"), F.lit("none"))).withColumn(
        "__leaf", F.pmod(F.xxhash64(key), F.lit(leaves)).cast("int"))
    placed.sortWithinPartitions(*_PLACE).write.parquet(f"{path}/rows")
    # Hashes skip nulls, so which columns are null is hashed too.
    values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    rows.sparkSession.read.parquet(f"{path}/rows").groupBy(*_PLACE).agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*values)).alias("mark"),
        F.bit_xor(F.xxhash64(F.lit(1), *values)).alias("mark2"),
    ).write.parquet(f"{path}/hashes")


def differing_leaves(spark: SparkSession, old: str, new: str) -> DataFrame:
    """``__part`` and ``__leaf`` of all leaves whose rows are not the same in both stored tables."""
    both = spark.read.parquet(f"{old}/hashes").unionByName(
        spark.read.parquet(f"{new}/hashes").withColumn("rows", -F.col("rows")))
    return both.groupBy(*_PLACE).agg(
        F.sum("rows").alias("rows"), F.bit_xor("mark").alias("mark"), F.bit_xor("mark2").alias("mark2"),
    ).where("rows != 0 or mark != 0 or mark2 != 0").select(*_PLACE)


def differences(spark: SparkSession, old: str, new: str, key: str) -> DataFrame:
    """Per key that is not the same in both stored tables: the ``change`` and the names of the ``differing`` columns.

    ``change`` is ``added``, ``removed`` or ``changed``; only changed rows have ``differing`` columns.
    """
    leaves = differing_leaves(spark, old, new)
    parts = [row[0] for row in leaves.select("__part").distinct().collect()]

    def rows(path: str, side: str) -> DataFrame:
        stored = spark.read.parquet(f"{path}/rows").where(F.col("__part").isin(parts)).join(leaves, _PLACE, "left_semi")
        return stored.select(F.col(key), F.struct(*[c for c in stored.columns if c not in (key, *_PLACE)]).alias(side))

    before, after = rows(old, "before"), rows(new, "after")
    names = before.schema["before"].dataType.names
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.`{c}`").eqNullSafe(F.col(f"after.`{c}`")), F.lit(c)) for c in names]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(
        F.size(differing) > 0, "changed")
    compared = before.join(after, key, "full_outer").select(
        key, change.alias("change"), F.when(change == "changed", differing).alias("differing"))
    return compared.where(F.col("change").isNotNull())
