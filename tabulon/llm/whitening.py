"""Whitened principal components of vectors, with equal vectors worked on once.

Equal vectors are grouped first. The covariance is that of the distinct vectors, each
weighing one or as much as it has copies: tasks centre their vectors, multiply them, and
Spark adds up the products row by row, so the driver sees one matrix as wide as a
vector. Every distinct vector is whitened once and joined back to its copies.

Defined results: vectors that are null, empty, or hold a null or non-finite entry are
left out, as are those of another length than most vectors have. A component without
variance does not count, so equal vectors alone, or an empty table, give no rows. Rows may
repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.joining import join_once_per_key
from tabulon.session import ship_package
from tabulon.sources.staging import staged

COMPONENTS = 4

_LEAST_SHARE = 1e-12
_LARGEST = np.iinfo(np.int64).max


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "vector", components: int = COMPONENTS,
           weigh_copies: bool = False) -> DataFrame:
    """One row per vector and component, for vectors of whole numbers (``array<bigint>``).

    ``whitened`` is the centred vector on the component, over the component's standard
    deviation. ``n`` is the number of vectors that the covariance is of. ``deviation`` is the
    squared distance from the mean times ``n`` squared, exact, or null if too large for a
    ``bigint``. ``explained`` is the component's share of the variance, ``identity_error`` the
    largest difference between the covariance of what was whitened and the identity.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).where(
        F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))
    distinct = staged(rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    widths = distinct.groupBy(F.size("vector").alias("width")).agg(F.sum("copies").alias("rows")).collect()
    schema = (f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n bigint, deviation bigint, "
              "whitened double, explained double, identity_error double")
    if not widths:
        return spark.createDataFrame([], schema)
    width, total = max(((r["width"], r["rows"]) for r in widths), key=lambda r: (r[1], r[0]))
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("bigint")
    fit = distinct.where(F.size("vector") == width).withColumn("weight", weight)

    n, sums, covariance = weighted_covariance(fit, "vector", width)
    values, directions = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-values)[:components] if values[i] > _LEAST_SHARE * np.trace(covariance)]
    if not kept:
        return spark.createDataFrame([], schema)
    directions = directions[:, kept] * np.sign(directions[np.abs(directions[:, kept]).argmax(0), kept])
    white = staged(fit.mapInArrow(
        _whitener(n, sums, directions / np.sqrt(values[kept])),
        "vector array<bigint>, copies bigint, weight bigint, deviation bigint, whitened array<double>"), "whitened-vectors")
    *_, check = weighted_covariance(white, "whitened", len(kept))
    error = float(np.abs(check - np.eye(len(kept))).max())

    shares = F.array(*[F.lit(float(values[i] / np.trace(covariance))) for i in kept])
    found = join_once_per_key(rows, white.drop("weight"), "vector", "copies", total)
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def weighted_covariance(vectors: DataFrame, column: str, width: int) -> tuple[int, list, np.ndarray]:
    """The sum of ``weight``, the weighted sum of each dimension, and the covariance of ``column``."""
    n = vectors.agg(F.sum("weight")).first()[0]
    sums = dict(vectors.select("weight", F.posexplode(column).alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x") * F.col("weight"))).collect())
    mean = np.array([sums[i] / n for i in range(width)])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch[column], width) - mean
            product += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield _matrix_rows(range(width), product)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch["row"].to_pylist(), _matrix(batch["products"], width)):
                added[row] = added.get(row, 0) + values
        if added:
            yield _matrix_rows(added, np.stack(list(added.values())))

    products = vectors.select(column, "weight").mapInArrow(multiply, _PRODUCTS).repartition("row").mapInArrow(add, _PRODUCTS)
    return n, [sums[i] for i in range(width)], np.array([r["products"] for r in products.orderBy("row").collect()]) / n


_PRODUCTS = "row int, products array<double>"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _matrix_rows(rows, values: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(rows), pa.int32()), pa.ListArray.from_arrays(offsets, values.ravel())], names=["row", "products"])


def _whitener(n: int, sums: list[int], projection: np.ndarray):
    mean = np.array([s / n for s in sums])

    def whiten_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"], len(sums))
            white = (x - mean) @ projection
            columns = [batch["vector"], batch["copies"], batch["weight"], pa.array(_deviations(x, n, sums), pa.int64()),
                       _matrix_rows(range(len(x)), white)["products"]]
            yield pa.RecordBatch.from_arrays(columns, names=["vector", "copies", "weight", "deviation", "whitened"])
    return whiten_batch


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sums of ``(n * x - sums)^2``, in Python's unbounded integers where they could leave 64 bits."""
    largest = n * max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) + max(map(abs, sums))
    fits = len(sums) * largest ** 2 <= _LARGEST
    apart = (x if fits else x.astype(object)) * n - np.array(sums, x.dtype if fits else object)
    return [found if found <= _LARGEST else None for found in (apart * apart).sum(1).tolist()]
