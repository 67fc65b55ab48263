"""Whitened principal components of embeddings, from exact integer covariances.

An entry c becomes the integer floor(1024 * c) + 100000. Sums of products over all rows are then
whole numbers, which come out the same however the rows are spread over tasks. They are found
bit by bit: each dimension, shifted so that its least value is 0, is written as bit planes, one
bit per row, 64 rows to a word. Two planes have as many ones in common as their AND has, and
that count, times the weights of both bits, is their part of the sum of products.

Tasks send one number per pair of dimensions. The driver centres these sums as integers and
finds the components there: a matrix of dimensions by dimensions, however many rows there are.

Rows are left out if their vector is null, if an entry is null, not finite or beyond 2^30, or if
their length is not that of most vectors (the greater of equally common ones). Repeated rows count each
time. An empty table gives no rows. A component along which nothing varies has no scale, so its
``whitened`` is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

SCALE, SHIFT = 1024, 100_000
_CHUNK = 1 << 14
_MOST = float(1 << 30)
_NO_VARIANCE = 1e-12  # of the total, where rounding hides the difference from none

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def _integers(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows of integers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), -1) + SHIFT


def sums_of_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each column of ``x`` and of the products of each two, as Python integers."""
    rows, dims = x.shape
    least = x.min(axis=0)
    shifted = (x - least).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((dims, -(-rows // 64) * 64), np.uint64)
    padded[:, :rows] = shifted.T
    planes = np.stack([np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1)
                       for b in range(bits)], axis=1).reshape(dims * bits, -1).view(np.uint64)
    whole = object if 2 * bits + rows.bit_length() > 62 else np.int64
    weight = np.array([1 << b for b in range(bits)], whole)
    both = np.zeros((dims, dims), whole)
    for i in range(dims):
        common = np.stack([np.bitwise_count(planes[i * bits + b] & planes[i * bits:]).sum(axis=1, dtype=np.int64)
                           for b in range(bits)])
        both[i, i:] = weight @ (common.reshape(bits, dims - i, bits).astype(whole) @ weight)
    both = np.triu(both) + np.triu(both, 1).T
    ones = np.bitwise_count(planes).sum(axis=1, dtype=np.int64).reshape(dims, bits)
    total, least = (ones.astype(whole) @ weight).astype(object), least.astype(object)
    products = both.astype(object) + np.outer(least, total) + np.outer(total, least) + rows * np.outer(least, least)
    return total + rows * least, products


def _added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum a square matrix that ``part`` makes of each run of rows over all rows."""
    arrow = pa.float64() if kind == "double" else pa.decimal128(38, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                found = part(_integers(batch.column("vector").slice(at, _CHUNK)))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.triu_indices(len(total))
            value = total[i, j].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array(value if kind == "double" else map(Decimal, value), arrow)], ["i", "j", "value"])

    cells = vectors.select("vector").mapInArrow(run, f"i int, j int, value {kind}").groupBy("i", "j").agg(
        F.sum("value").alias("value")).collect()
    size = max((c.j for c in cells), default=-1) + 1
    out = np.zeros((size, size), float if kind == "double" else object)
    for i, j, value in cells:
        out[i, j] = out[j, i] = value if kind == "double" else int(value)
    return out


def _with_ones(x: np.ndarray) -> np.ndarray:
    """Number of rows, sums and sums of products in one matrix."""
    total, products = sums_of_products(x)
    return np.block([[np.array([[len(x)]], object), total[None, :]], [total[:, None], products]])


def _comparable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    usable = F.forall("vector", lambda c: F.coalesce(F.abs(c) < _MOST, F.lit(False)))  # NaN is the greatest value
    rows = vectors.select(vectors[vec_id].cast("long").alias("vec_id"), vectors[vector].alias("vector")).where(
        usable & (F.size("vector") > 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (sizes.size if sizes else 0))


def whiten(vectors: DataFrame, components: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    ``whitened`` is the place along the component in standard deviations, ``explained`` the component's
    part of all variance. ``deviation`` is the squared distance from the mean, times the square
    of the number ``n`` of vectors, null if that does not fit a long. ``identity_error`` tells how far the
    covariances of ``whitened``, measured over all rows, are from those of independent values.
    """
    rows = _comparable(vectors, vec_id, vector)
    sums = _added_up(rows, _with_ones, "decimal(38,0)")
    if not len(sums):
        return vectors.sparkSession.createDataFrame([], RESULT)
    n, total = sums[0, 0], sums[0, 1:]
    centred = n * sums[1:, 1:] - np.outer(total, total)
    covariance = (centred / (n * n)).astype(float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    everything = float(np.trace(centred) / (n * n))
    varies = values > _NO_VARIANCE * everything
    project = directions[:, varies] / np.sqrt(values[varies])
    mean, rest = (total // n).astype(np.int64), (total % n).astype(object)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - mean - (rest / n).astype(float)) @ project

    def deviations(x: np.ndarray) -> list[int | None]:
        apart = x - mean
        most = int(np.abs(apart).max(initial=0)) + 1
        if len(mean) * (most * n) ** 2 < 1 << 62:
            return np.square(apart * n - rest.astype(np.int64)).sum(axis=1).tolist()
        exact = np.square(apart.astype(object) * n - rest).sum(axis=1)
        return [d if d < 1 << 63 else None for d in exact]

    kind = StructType().add("deviation", LongType()).add("whitened", ArrayType(DoubleType()))

    @F.arrow_udf(kind)
    def placed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            x = _integers(column) if len(column) else np.zeros((0, len(mean)), np.int64)
            out = np.full((len(x), len(values)), np.nan)
            out[:, varies] = whitened(x)
            flat = pa.array(out.ravel(), pa.float64(), from_pandas=True)
            yield pa.StructArray.from_arrays(
                [pa.array(deviations(x), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(values), pa.int32()), flat)],
                ["deviation", "whitened"])

    def squares(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([np.ones(len(x)), whitened(x)])
        return w.T @ w

    measured = _added_up(rows, squares, "double") / n
    between = measured[1:, 1:] - np.outer(measured[0, 1:], measured[0, 1:])
    error = float(np.abs(between - np.eye(len(between))).max(initial=0))
    share = F.array(*(F.lit(float(v / everything) if everything else 0.0) for v in values))

    def result(w: Column) -> DataFrame:
        return rows.select("vec_id", w.alias("w")).select(
            "vec_id", "w.deviation", F.posexplode("w.whitened").alias("component", "whitened"))
    return result(placed("vector")).select(
        "vec_id", (F.col("component") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation",
        "whitened", share[F.col("component")].alias("explained"), F.lit(error).alias("identity_error"))
