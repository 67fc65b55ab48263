"""Catalog tables: the ``user_data`` load target, its error table, keyed profile and history tables.

Tables are Parquet data-source tables (``USING parquet``), created if absent, so a rerun
reuses them. Appends go by column name: rows are projected onto the table's own column
order before the insert, never matched by position.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeflowkit.functions.api_schema import USER_DATA_COLUMNS, USER_DATA_DDL
from lakeflowkit.sources import storage

ERRORS_DDL = ("request_id BIGINT, attempt INT, url STRING, kind STRING, status INT, "
              "message STRING, logged_at TIMESTAMP")
BUCKET = "key_bucket"
USER_COLUMNS = [c for c, _, _ in USER_DATA_COLUMNS]


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}{loc}")


def ensure_table(spark: SparkSession, name: str, ddl: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(name)} ({ddl}) USING parquet")


def ensure_user_tables(spark: SparkSession, database: str, table: str = "user_data",
                       location: str | None = None) -> tuple[str, str]:
    """Create the database, ``<table>`` and ``<table>_errors`` if absent; return both names."""
    ensure_database(spark, database, location)
    name, errors = f"{database}.{table}", f"{database}.{table}_errors"
    ensure_table(spark, name, USER_DATA_DDL)
    ensure_table(spark, errors, ERRORS_DDL)
    return name, errors


def append_by_name(df: DataFrame, name: str) -> None:
    cols = df.sparkSession.table(_q(name)).columns
    df.select(*cols).write.insertInto(_q(name))


def append_errors(errors: DataFrame, name: str) -> None:
    append_by_name(errors.withColumn("logged_at", F.current_timestamp()), name)


def preview(spark: SparkSession, name: str, n: int = 5, order_by: list[str] | None = None):
    """Any ``n`` rows of a catalog table (or the first ``n`` by ``order_by``)."""
    t = spark.table(_q(name))
    if order_by:
        t = t.orderBy(*order_by)
    return t.limit(n)


def merge_buckets(spark: SparkSession, name: str, incoming: DataFrame, key: str,
                  merge: Callable[[DataFrame], DataFrame], location_root: str, buckets: int = 32) -> DataFrame:
    """Merge ``incoming`` into the keyed table ``name``, created if absent. Rows without a key are left out.

    ``merge`` gets the stored and the incoming rows of some keys, all rows of a key together,
    and returns what the table shall hold for them; it groups by ``BUCKET`` and the key.

    The table is partitioned by a hash of the key into ``buckets`` (fixed when it is created), and
    only buckets with incoming keys are read and written. Parquet tables cannot be updated in
    place, so a merged bucket is written to a new folder below ``location_root`` and its partition
    is then pointed there. If merging the same input twice changes nothing, a merge that stopped at any
    point is simply run again; the buckets that it had not reached still hold their old rows.
    """
    cols = incoming.columns
    if not spark.catalog.tableExists(name):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in incoming.schema.fields)
        spark.sql(f"CREATE TABLE {_q(name)} ({ddl}, `{BUCKET}` INT) USING parquet PARTITIONED BY (`{BUCKET}`) "
                  f"LOCATION '{location_root}' TBLPROPERTIES ('{BUCKET}s' = '{buckets}')")
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {_q(name)} ('{BUCKET}s')").first().value)
    fresh = storage.written_once(incoming.where(F.col(key).isNotNull()).withColumn(
        BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")), "upsert")
    touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
    stored = spark.table(_q(name)).where(F.col(BUCKET).isin(touched))
    merged = merge(stored.unionByName(fresh)).select(*cols, BUCKET)
    path = f"{location_root.rstrip('/')}/version-{uuid.uuid4().hex}"
    merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
    known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {_q(name)}").collect()}
    added = []
    for k in touched:
        part, location = f"PARTITION (`{BUCKET}` = {k})", f"LOCATION '{path}/{BUCKET}={k}'"
        if f"{BUCKET}={k}" in known:
            spark.sql(f"ALTER TABLE {_q(name)} {part} SET {location}")
        else:
            added.append(f"{part} {location}")
    if added:
        spark.sql(f"ALTER TABLE {_q(name)} ADD {' '.join(added)}")
    spark.catalog.refreshTable(name)
    return spark.table(_q(name)).select(*cols)


def upsert_latest(spark: SparkSession, name: str, incoming: DataFrame, key: str,
                  order: list[str], location_root: str, buckets: int = 32) -> DataFrame:
    """Per key, keep the row with the greatest ``order`` tuple, whether it was stored before or arrives now."""
    def latest(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(BUCKET, key).agg(F.max_by(F.struct(*incoming.columns), F.struct(*order)).alias("w"))
                .select("w.*", BUCKET))
    return merge_buckets(spark, name, incoming, key, latest, location_root, buckets)


def keep_history(spark: SparkSession, name: str, incoming: DataFrame, key: str, state: list[str], at: str,
                 order: list[str], location_root: str, buckets: int = 32) -> DataFrame:
    """Add observations to the history table ``name`` and return every version that it then knows.

    A row of ``incoming`` says that ``key`` had the values ``state`` at the time ``at``; of several for one
    time, the one with the greatest ``order`` tuple counts. A version begins with the first
    observation of a key and with each that differs from the one before it. It has its key and state, and
    held from ``valid_from`` until ``valid_to``, null for the latest.

    The table keeps the observations that changed nothing, too: one that arrives late can fall between
    them and begin a version. So the history is the same in whatever order, and however often, they come.
    """
    def versions(rows: DataFrame) -> DataFrame:
        seen = rows.groupBy(BUCKET, key, at).agg(F.max_by(F.struct(*state, *order), F.struct(*order)).alias("w")).select(
            BUCKET, key, at, "w.*")
        of_key = Window.partitionBy(BUCKET, key)
        values = F.struct(*state)
        begins = ~values.eqNullSafe(F.lag(values).over(of_key.orderBy(at)))
        of_kind = Window.partitionBy(BUCKET, key, "begins").orderBy(at)
        return seen.withColumn("begins", begins).withColumn("valid_to", F.when(F.col("begins"), F.lead(at).over(of_kind)))

    observed = incoming.select(key, *state, at, *order, F.lit(True).alias("begins"),
                               F.lit(None).cast("timestamp").alias("valid_to"))
    table = merge_buckets(spark, name, observed, key, versions, location_root, buckets)
    return table.where("begins").select(key, *state, F.col(at).alias("valid_from"), "valid_to")


def replace_rows(spark: SparkSession, name: str, rows: DataFrame, location_root: str) -> DataFrame:
    """Make ``rows`` the content of the table ``name``, created if absent.

    They are written to a new folder below ``location_root``, to which the catalog entry is
    then pointed, so ``rows`` may be read from the table itself.
    """
    path = f"{location_root.rstrip('/')}/version-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_q(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE {_q(name)} ({ddl}) USING parquet LOCATION '{path}'")
    return spark.table(_q(name))
