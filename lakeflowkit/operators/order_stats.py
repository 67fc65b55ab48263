"""Exact order statistics at scale: global row index, middle rows, median.

A global ``row_number()`` over an unpartitioned window runs in a single task. Instead:

1. Aggregate the column to ``value, cnt`` (one row per distinct value, combined map-side).
   Ties collapse here, so a value that holds a third of all rows is one row, not a hot task.
2. Range-partition the distinct values; each partition is a bucket. Where the cuts lie only
   balances the work; the result does not depend on them.
3. Sum counts per bucket (one row per bucket), turn them into running offsets, and add a
   running sum within each bucket. Every distinct value then knows ``start``, the index of
   its first occurrence.

The distinct-value table and the starts are written once to shared storage, so the input
column is scanned and shuffled once.

Exact medians and middle rows need only the one or two buckets that hold the middle
indexes, located from the bucket totals; only those buckets' values are ordered. The full
index is regenerated from ``start, cnt`` in chunks of bounded length, so even a value that
repeats billions of times is expanded by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflowkit.sources import storage


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        n = 200
    return max(1, n)


def _bucketed(df: DataFrame, col: str, nb: int) -> tuple[DataFrame, DataFrame]:
    """``value, cnt, bucket`` and the per-bucket ``bucket, bucket_cnt, bucket_start``.

    Buckets are the partitions of a range partitioning of the distinct values.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("cnt"))
    vb = storage.written_once(counts.repartitionByRange(nb, "value").withColumn(
        "bucket", F.spark_partition_id()), "value-counts")
    per_bucket = vb.groupBy("bucket").agg(F.sum("cnt").alias("bucket_cnt"))
    # One row per bucket, read several times: kept in memory (recomputed from the
    # checkpointed value counts if an executor is lost).
    offsets = per_bucket.select(
        "bucket", "bucket_cnt",
        (F.sum("bucket_cnt").over(Window.orderBy("bucket")
                                  .rowsBetween(Window.unboundedPreceding, 0))
         - F.col("bucket_cnt")).alias("bucket_start")).cache()
    return vb, offsets


def _starts(vb: DataFrame, offsets: DataFrame) -> DataFrame:
    within = Window.partitionBy("bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0)
    return (vb.join(F.broadcast(offsets.select("bucket", "bucket_start")), "bucket")
            .select("value", "cnt",
                    (F.col("bucket_start") + F.sum("cnt").over(within) - F.col("cnt"))
                    .cast("bigint").alias("start")))


def value_starts(df: DataFrame, col: str, buckets: int | None = None) -> DataFrame:
    """``value, cnt, start`` per distinct non-null value of ``col``, in ascending order.

    ``start`` is the 0-based index of the value's first occurrence in the sorted column.
    The distinct-value table and the result are each written once (checkpointed): the
    column is scanned and shuffled a single time however often the result is used.
    """
    vb, offsets = _bucketed(df, col, _buckets(df, buckets))
    storage.ensure_checkpoint_dir(df.sparkSession)
    return _starts(vb, offsets).checkpoint(eager=True)


def row_index(df: DataFrame, col: str, index_col: str = "row_index",
              buckets: int | None = None, chunk: int = 1000) -> DataFrame:
    """``row_index, <col>``: the non-null values of ``col`` in ascending order, numbered from 0.

    Equal values take consecutive indexes. Every value's run of indexes is cut into pieces of
    at most ``chunk``, and the pieces are spread over tasks before they are expanded.
    """
    starts = value_starts(df, col, buckets)
    out_type = df.schema[col].dataType
    piece = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("cnt") - 1) / chunk)))
    pieces = starts.select("value", "start", "cnt", piece.alias("piece")).select(
        "value", (F.col("start") + F.col("piece") * chunk).alias("lo"),
        (F.col("start") + F.least("cnt", (F.col("piece") + 1) * chunk)).alias("hi"))
    return pieces.repartition(_buckets(df, buckets), "lo").select(
        F.explode(F.sequence("lo", F.col("hi") - 1)).alias(index_col),
        F.col("value").cast(out_type).alias(col))


def middle_rows(df: DataFrame, col: str, index_col: str = "row_index",
                buckets: int | None = None) -> DataFrame:
    """``row_index, <col>`` at indexes ``floor((n-1)/2)`` and ``ceil((n-1)/2)``.

    One row for an odd count, two for an even count, none for no values. The bucket totals
    (one row per bucket) locate the one or two buckets holding the middle indexes, and only
    those buckets' distinct values are ordered.
    """
    vb, offsets = _bucketed(df, col, _buckets(df, buckets))
    n = offsets.agg(F.coalesce(F.sum("bucket_cnt"), F.lit(0)).alias("n"))
    mids = n.where(F.col("n") > 0).select(F.explode(F.array_distinct(F.array(
        F.floor((F.col("n") - 1) / 2), F.ceil((F.col("n") - 1) / 2)))).alias("idx"))
    hit_buckets = offsets.join(
        F.broadcast(mids),
        (F.col("idx") >= F.col("bucket_start"))
        & (F.col("idx") < F.col("bucket_start") + F.col("bucket_cnt")))
    wanted = hit_buckets.select("bucket").distinct()
    starts = _starts(vb.join(F.broadcast(wanted), "bucket", "left_semi"), offsets)
    out_type = df.schema[col].dataType
    hit = starts.join(
        F.broadcast(mids),
        (F.col("idx") >= F.col("start")) & (F.col("idx") < F.col("start") + F.col("cnt")))
    return hit.select(F.col("idx").cast("bigint").alias(index_col),
                      F.col("value").cast(out_type).alias(col))


def exact_median_ranked(df: DataFrame, col: str, buckets: int | None = None) -> DataFrame:
    """One row ``median``: mean of the middle rows; null for no values.

    Suited to columns of unbounded cardinality: after one aggregate to distinct values, only
    the one or two buckets that hold the middle indexes are ordered.
    """
    mid = middle_rows(df, col, "idx", buckets)
    return mid.agg(F.avg(F.col(col).cast("double")).alias("median"))


def exact_median_by_ranked(df: DataFrame, col: str, by: str, buckets: int | None = None) -> DataFrame:
    """``<by>, median``: the exact median of ``col`` for each value of ``by`` that has any.

    As :func:`exact_median_ranked`, for groups: a large group spans several buckets, and only
    those that hold a middle index are ordered. A null in ``by`` is a group of its own.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(by).alias("key"), F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("cnt"))
    vb = storage.written_once(counts.repartitionByRange(_buckets(df, buckets), "key", "value").withColumn(
        "bucket", F.spark_partition_id()), "group-value-counts")
    group = Window.partitionBy("key")
    parts = vb.groupBy("key", "bucket").agg(F.sum("cnt").alias("size")).select(
        F.col("key").alias("of"), F.col("bucket").alias("part"), "size",
        (F.sum("size").over(group.orderBy("bucket")) - F.col("size")).alias("first"),
        F.sum("size").over(group).alias("n"))
    lo, hi = F.floor((F.col("n") - 1) / 2), F.ceil((F.col("n") - 1) / 2)
    middle = parts.where((F.col("first") <= hi) & (lo < F.col("first") + F.col("size")))
    near = vb.join(middle, F.col("key").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part")))
    end = F.col("first") + F.sum("cnt").over(Window.partitionBy("key", "bucket").orderBy("value"))
    ranked = near.select("key", F.col("value").cast("double").alias("value"), "cnt", lo.alias("lo"), hi.alias("hi"),
                         end.alias("end"))

    def at(index: str) -> Column:
        return F.max(F.when((F.col("end") - F.col("cnt") <= F.col(index)) & (F.col(index) < F.col("end")), F.col("value")))
    return ranked.groupBy(F.col("key").alias(by)).agg(((at("lo") + at("hi")) / 2).alias("median"))


def exact_median(df: DataFrame, col: str, by: list[str] | None = None,
                 count_col: str | None = None) -> DataFrame:
    """Exact median of ``col`` (optionally per group ``by``), ignoring nulls.

    Built on Spark's ``median``, whose buffer holds one counter per distinct value and
    merges map-side: the right choice for columns of modest cardinality such as ages, even
    when one group is very large. ``count_col`` adds the number of non-null values.
    """
    aggs = []
    if count_col:
        aggs.append(F.count(col).alias(count_col))
    aggs.append(F.median(F.col(col).cast("double")).alias("median"))
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def approx_median(df: DataFrame, col: str, accuracy: int = 10000) -> DataFrame:
    """One row ``median``: a value of ``col`` whose rank is within ``n / accuracy`` of n/2."""
    return df.agg(F.percentile_approx(col, 0.5, accuracy).cast("double").alias("median"))
