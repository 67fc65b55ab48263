"""Load the people API into the ``user_data`` table.

The load validates request URLs, takes each fetched response once, parses its body by a
fixed layout, flattens every person to 38 columns, appends them by name to ``user_data``
(created with its database if absent) and appends one error row per request or response
that loads nothing. The parsed responses are checkpointed once, so the rows and the errors
come from the same parse and a retried task never parses or fetches anew.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeflowkit.functions import api as fa
from lakeflowkit.functions.api_schema import DECLARED, DECLARED_LEAVES, NESTED_PRESET, USER_DATA_COLUMNS
from lakeflowkit.operators import api as ops
from lakeflowkit.operators import api_layout
from lakeflowkit.operators.fetch import Transport, fetch_urls, urllib_get
from lakeflowkit.operators import order_stats
from lakeflowkit.sources import catalog, storage
from lakeflowkit.sources.tables import read_table

ERROR_COLUMNS = ["request_id", "attempt", "url", "kind", "status"]
LOADED = "LOADED"
NOT_FETCHED = "NOT_FETCHED"


@dataclass
class LoadResult:
    table: str            # catalog name of the target table
    errors_table: str     # catalog name of the error table
    rows: DataFrame       # the rows this load appended (lazy, from the checkpointed parse)
    errors: DataFrame     # the error rows this load appended

    def preview(self, spark: SparkSession, n: int = 5) -> DataFrame:
        """Any ``n`` rows of the target table, read back from the catalog."""
        return catalog.preview(spark, self.table, n)


def api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_requests", ["request_id", "url"])


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses",
                      ["request_id", "attempt", "fetched_at", "status", "body", "error"])


def checked_responses(responses: DataFrame, schema: StructType = DECLARED,
                      checkpoint: bool = True) -> DataFrame:
    """Distinct responses with every 2xx body parsed and classified, written once."""
    checked = ops.check_bodies(ops.distinct_responses(responses), schema)
    if checkpoint:
        checked = storage.written_once(checked, "checked-responses")
    return checked


def user_rows(checked: DataFrame, nested: bool = False,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """The user_data rows of every fitting response (plus ``keep`` columns)."""
    persons = ops.explode_persons(checked, keep=("fetched_at",))
    flat = ops.flatten(persons, nested=nested, keep=("fetched_at",))
    return ops.conform(flat, keep=keep, postcode_text=nested)


def load_errors(requests: DataFrame, responses: DataFrame, checked: DataFrame) -> DataFrame:
    return ops.fetch_errors(requests, ops.distinct_responses(responses)).unionByName(
        ops.body_errors(requests, checked))


def load_api(spark: SparkSession, requests: DataFrame, responses: DataFrame, database: str,
             table: str = "user_data", nested: bool = False,
             location: str | None = None) -> LoadResult:
    """The whole load: returns the target and error tables and what this run appended.

    Appends are not deduplicated: loading the same responses twice stores them twice.
    """
    name, errors_name = catalog.ensure_user_tables(spark, database, table, location)
    checked = checked_responses(responses, NESTED_PRESET if nested else DECLARED)
    rows = user_rows(checked, nested=nested)
    errors = load_errors(requests, responses, checked)
    catalog.append_by_name(rows, name)
    catalog.append_errors(errors, errors_name)
    return LoadResult(name, errors_name, rows, errors)


def fetch_and_load(spark: SparkSession, requests: DataFrame, database: str, table: str = "user_data",
                   nested: bool = False, location: str | None = None, timeout: float = 30.0,
                   transport: Transport = urllib_get) -> LoadResult:
    """GET every request with a URL once and load what the answers hold.

    The answers are landed before anything reads them, so nothing is fetched twice; a failed
    request becomes a row of the error table and stops no other.
    """
    answers = storage.written_once(fetch_urls(requests, timeout, transport=transport), "responses")
    return load_api(spark, requests, answers, database, table, nested, location)


# ---- queries over the api_requests / api_responses tables -------------------------------

def _fresh_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """A database name of its own and a location for it under the shared folder."""
    db = f"{label}_{uuid.uuid4().hex[:10]}"
    return db, storage.new_work_dir(spark, db)


def api_fetch(spark: SparkSession, tables_dir: str, timeout: float = 10.0) -> DataFrame:
    """GET every valid request URL from the executors, land the responses once, read them."""
    landing = storage.new_work_dir(spark, "api-fetch")
    fetch_urls(api_requests(spark, tables_dir), timeout).write.parquet(landing)
    return spark.read.parquet(landing)


def api_valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.valid_requests(api_requests(spark, tables_dir))


def api_fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fetch_errors(api_requests(spark, tables_dir),
                            ops.distinct_responses(api_responses(spark, tables_dir))
                            ).select(*ERROR_COLUMNS)


def api_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_summary(checked_responses(api_responses(spark, tables_dir),
                                               checkpoint=False))


def api_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons = ops.explode_persons(checked_responses(api_responses(spark, tables_dir),
                                                    checkpoint=False))
    return persons.select("request_id", "attempt", "pos", "r.gender", "r.email", "r.nat",
                          "info.seed", F.col("info.results").alias("total_results"),
                          "info.page")


def api_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons = ops.explode_persons(checked_responses(api_responses(spark, tables_dir),
                                                    checkpoint=False))
    return ops.flatten(persons)


def table_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.conform(api_flatten(spark, tables_dir))


def api_parse_nested_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons = ops.explode_persons(checked_responses(api_responses(spark, tables_dir),
                                                    NESTED_PRESET, checkpoint=False))
    flat = ops.flatten(persons, nested=True)
    return flat.select("request_id", "attempt", "pos", "city", "state", "country",
                       "postcode", "latitude", "longitude", "timezone_offset",
                       "timezone_description")


def api_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load into a new, empty ``user_data`` and return the table's rows (what was appended)."""
    db, loc = _fresh_database(spark, "people")
    res = load_api(spark, api_requests(spark, tables_dir), api_responses(spark, tables_dir),
                   db, location=loc)
    res.preview(spark).show()
    return spark.table(res.table)


def api_load_nested_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    db, loc = _fresh_database(spark, "people")
    res = load_api(spark, api_requests(spark, tables_dir), api_responses(spark, tables_dir),
                   db, nested=True, location=loc)
    return spark.table(res.table)


def api_load_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the load into a new table and return its error table's rows."""
    db, loc = _fresh_database(spark, "people")
    res = load_api(spark, api_requests(spark, tables_dir), api_responses(spark, tables_dir),
                   db, location=loc)
    return spark.table(res.errors_table).select(*ERROR_COLUMNS)


def api_load_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load twice into the same table; the second run reuses database and table."""
    db, loc = _fresh_database(spark, "people")
    reqs, resp = api_requests(spark, tables_dir), api_responses(spark, tables_dir)
    load_api(spark, reqs, resp, db, location=loc)
    res = load_api(spark, reqs, resp, db, location=loc)
    return spark.table(res.table)


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows of ``user_data``, read from the catalog after a load into an empty table."""
    db, loc = _fresh_database(spark, "people")
    res = load_api(spark, api_requests(spark, tables_dir), api_responses(spark, tables_dir),
                   db, location=loc)
    return res.preview(spark, 5)


def loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows one load appends, computed without writing a table."""
    return user_rows(checked_responses(api_responses(spark, tables_dir), checkpoint=False))


def user_counts_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (loaded_rows(spark, tables_dir).groupBy("txtnationality")
            .agg(F.count(F.lit(1)).alias("n")))


def user_age_median_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_stats.exact_median(loaded_rows(spark, tables_dir), "intdobage",
                                    by=["txtnationality"], count_col="n_ages")


def api_retry_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: attempts landed, the last attempt and its outcome, and persons loaded.

    ``outcome`` is BLANK_URL (never sent), NOT_FETCHED (valid URL, nothing landed), LOADED
    (the last attempt's body fits), or the last attempt's error kind; ``persons_loaded``
    counts the persons of every fitting attempt, as the load appends them.
    """
    reqs = api_requests(spark, tables_dir)
    resp = ops.distinct_responses(api_responses(spark, tables_dir))
    checked = ops.check_bodies(resp)
    good = checked.select(
        *ops.KEYS, F.coalesce(F.col("kind"), F.lit(LOADED)).alias("outcome"),
        F.when(F.col("doc.results").isNotNull(), F.size("doc.results"))
        .otherwise(F.lit(0)).alias("persons"))
    failed = ops.response_errors(reqs, resp).select(
        *ops.KEYS, F.col("kind").alias("outcome"), F.lit(0).alias("persons"))
    per_request = good.unionByName(failed).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("attempt").alias("last_attempt"),
        F.max_by("outcome", "attempt").alias("last_outcome"),
        F.sum("persons").cast("bigint").alias("persons_loaded"))
    j = reqs.join(per_request, "request_id", "left")
    outcome = (F.when(fa.is_blank("url"), F.lit(fa.BLANK_URL))
               .when(F.col("attempts").isNull(), F.lit(NOT_FETCHED))
               .otherwise(F.col("last_outcome")))
    return j.select("request_id", F.coalesce("attempts", F.lit(0)).cast("bigint")
                    .alias("attempts"), "last_attempt", outcome.alias("outcome"),
                    F.coalesce("persons_loaded", F.lit(0)).cast("bigint")
                    .alias("persons_loaded"))


PROFILE_ORDER = ["fetched_at", "request_id", "attempt", "pos"]


def merge_profiles(spark: SparkSession, checked: DataFrame, name: str,
                   location_root: str) -> DataFrame:
    """Upsert loaded persons into the profile table ``name`` keyed by login uuid: a later
    fetch (then greater request, attempt, position) replaces an earlier one."""
    incoming = user_rows(checked, keep=("fetched_at", "request_id", "attempt", "pos"))
    return catalog.upsert_latest(spark, name, incoming.where(F.col("txtloginuuid").isNotNull()),
                                 "txtloginuuid", PROFILE_ORDER, location_root)


def user_profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    db, loc = _fresh_database(spark, "profiles")
    catalog.ensure_database(spark, db, loc)
    checked = checked_responses(api_responses(spark, tables_dir))
    table = merge_profiles(spark, checked, f"{db}.user_profile", f"{loc}/user_profile")
    return table.select(*catalog.USER_COLUMNS)


# What describes a person, and not the response that listed them.
_OF_PERSON = {name for path, name in DECLARED_LEAVES if path.startswith("r.")}
PROFILE_COLUMNS = [column for column, _, leaf in USER_DATA_COLUMNS if leaf in _OF_PERSON]


def merge_profile_history(spark: SparkSession, checked: DataFrame, name: str, location_root: str) -> DataFrame:
    """Add loaded persons to the history table ``name``; return every version of every profile."""
    key = "txtloginuuid"
    history = catalog.keep_history(
        spark, name, user_rows(checked, keep=("fetched_at", "request_id", "attempt", "pos")), key,
        [c for c in PROFILE_COLUMNS if c != key], "fetched_at", ["request_id", "attempt", "pos"], location_root)
    return history.select(*PROFILE_COLUMNS, "valid_from", "valid_to")


def user_profile_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all responses into a new history table and return the versions it holds."""
    db, loc = _fresh_database(spark, "profile_history")
    catalog.ensure_database(spark, db, loc)
    checked = checked_responses(api_responses(spark, tables_dir))
    return merge_profile_history(spark, checked, f"{db}.user_profile_history", f"{loc}/user_profile_history")


def api_layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types in the answers that the declared layout lacks."""
    return api_layout.layout_drift(api_responses(spark, tables_dir)).select(
        "path", "json_type", "declared_type", "responses", "occurrences", "first_seen")
