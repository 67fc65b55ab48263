"""People-API responses: validate, parse, explode, flatten, conform, and report errors.

Everything is built-in Spark SQL: ``from_json`` against a fixed layout (no inference, no
Python per row), ``posexplode`` for the persons, one ``select`` for the 38 leaves. A body
that does not fit the layout is flagged through the parser's corrupt-record column instead
of failing the load, so one bad response costs only its own persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lakeflowkit.functions import api as fa
from lakeflowkit.functions.api_schema import (CORRUPT_COLUMN, DECLARED, DECLARED_LEAVES,
                                              NESTED_PLACE_LEAVES, USER_DATA_COLUMNS)

KEYS = ["request_id", "attempt"]
INT_TEXT = r"^[+-]?[0-9]+$"


def valid_requests(requests: DataFrame) -> DataFrame:
    """``request_id, url, valid``: a request is valid unless its URL is null or blank."""
    return requests.select("request_id", "url", (~fa.is_blank("url")).alias("valid"))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per (request_id, attempt); rows landed twice are identical copies.

    In batch, whole-row ``distinct`` hashes the rows (no sort of the bodies); on a stream the
    state must stay small, so only the key columns are remembered.
    """
    if responses.isStreaming:
        return responses.dropDuplicates(KEYS)
    return responses.distinct()


def check_bodies(responses: DataFrame, schema: StructType = DECLARED) -> DataFrame:
    """2xx responses with their parsed body ``doc`` and ``kind``: null when the body fits
    ``schema``, INVALID_JSON when it is null or not a JSON object, SCHEMA_MISMATCH when a
    value has the wrong type (text where an integer is declared).

    Each body is parsed once; only bodies the parser rejects are looked at again, to tell
    text that is not a JSON object from an object of the wrong shape.
    """
    ok = responses.where(fa.is_success("status"))
    # The parser stops after the first value. A seal behind the body is only reached, at its
    # place, if the body is exactly one value; it depends on the body, so no body can hold it.
    seal = F.hex(F.xxhash64("body"))
    sealed = F.concat(F.lit('{"body":'), "body", F.lit(',"seal":"'), seal, F.lit('"}'))
    outer = StructType([StructField("body", StructType([f for f in schema.fields if f.name != CORRUPT_COLUMN])),
                        StructField("seal", StringType()), StructField(CORRUPT_COLUMN, StringType())])
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    parsed = ok.select(*KEYS, "fetched_at", "status", "body", seal.alias("seal"),
                       F.from_json(sealed, outer, options).alias("doc"))
    whole = F.coalesce(F.col("doc.seal") == F.col("seal"), F.lit(False))
    fits = whole & F.col("doc.body").isNotNull() & F.col(f"doc.{CORRUPT_COLUMN}").isNull()
    kind = (F.when(fits, F.lit(None).cast("string"))
            .when(~whole | ~fa.is_json_object("body"), F.lit(fa.INVALID_JSON))
            .otherwise(F.lit(fa.SCHEMA_MISMATCH)))
    return parsed.select(*KEYS, "fetched_at", "status", kind.alias("kind"),
                         F.when(fits, F.col("doc.body")).alias("doc"))


def parse_summary(checked: DataFrame) -> DataFrame:
    """``request_id, attempt, corrupt, result_count, seed, total_results, page, version``."""
    good = F.col("kind").isNull()
    return checked.select(
        *KEYS, (~good).alias("corrupt"),
        F.when(good & F.col("doc.results").isNotNull(), F.size("doc.results"))
        .cast("int").alias("result_count"),
        F.col("doc.info.seed").alias("seed"),
        F.col("doc.info.results").alias("total_results"),
        F.col("doc.info.page").alias("page"),
        F.col("doc.info.version").alias("version"))


def explode_persons(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``results`` of every fitting response: keys, ``pos``, the
    person ``r`` and the response's ``info``. Empty, null or missing results give none.

    ``doc`` is already null for bodies that do not fit, so no filter is needed; a filter
    here would be pushed below the parse and make Spark parse every body twice.
    """
    return checked.select(*KEYS, *keep, F.posexplode("doc.results").alias("pos", "r"),
                          F.col("doc.info").alias("info")).withColumn(
        "pos", F.col("pos").cast(IntegerType()))


def flatten(persons: DataFrame, nested: bool = False,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Keys, ``pos`` and the 38 flat leaves, in order. With ``nested`` the place leaves are
    read from under ``location`` (postcode as text)."""
    cols = []
    for path, name in DECLARED_LEAVES:
        if nested and name in NESTED_PLACE_LEAVES:
            path = NESTED_PLACE_LEAVES[name]
        cols.append(F.col(path).alias(name))
    return persons.select(*KEYS, *keep, "pos", *cols)


def conform(flat: DataFrame, keep: tuple[str, ...] = ("request_id", "attempt", "pos"),
            postcode_text: bool = False) -> DataFrame:
    """Fit flat rows to the ``user_data`` columns by name, with the table's types.

    Integers narrow to INT with ``try_cast`` (out of range gives null, never a failed load);
    integers bound for text columns become their decimal text. With ``postcode_text`` the
    postcode is text and becomes an INT only when it is a base-10 integer in range.
    """
    cols = []
    for name, dtype, src in USER_DATA_COLUMNS:
        c = F.col(src)
        if postcode_text and src == "postcode":
            c = F.when(F.trim(c).rlike(INT_TEXT), F.trim(c).try_cast("int"))
        elif isinstance(dtype, IntegerType):
            c = c.try_cast("int")
        else:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return flat.select(*keep, *cols)


def blank_url_errors(requests: DataFrame) -> DataFrame:
    """Error rows for requests whose URL is null or blank; such requests are never sent."""
    return requests.where(fa.is_blank("url")).select(
        "request_id", F.lit(None).cast("int").alias("attempt"), "url",
        F.lit(fa.BLANK_URL).alias("kind"), F.lit(None).cast("int").alias("status"),
        F.lit("null or blank url; no request made").alias("message"))


def response_errors(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Error rows for responses with an HTTP status outside 2xx (HTTP, with the body as
    message) or with no status at all (TRANSPORT, with the transport error)."""
    failed = responses.where(~fa.is_success("status")).select(
        *KEYS,
        F.when(F.col("status").isNotNull(), F.lit(fa.HTTP)).otherwise(F.lit(fa.TRANSPORT))
        .alias("kind"),
        "status",
        F.when(F.col("status").isNotNull(), F.col("body")).otherwise(F.col("error"))
        .alias("message"))
    return failed.join(requests.select("request_id", "url"), "request_id", "left").select(
        *KEYS, "url", "kind", "status", "message")


def fetch_errors(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``request_id, attempt, url, kind, status, message`` for blank URLs, HTTP statuses
    outside 2xx and transport failures."""
    return blank_url_errors(requests).unionByName(response_errors(requests, responses))


def body_errors(requests: DataFrame, checked: DataFrame) -> DataFrame:
    """Error rows for 2xx responses whose body is not JSON or does not fit the layout."""
    bad = checked.where(F.col("kind").isNotNull()).select(
        *KEYS, "kind", "status",
        F.when(F.col("kind") == fa.INVALID_JSON, F.lit("body is not a JSON object"))
        .otherwise(F.lit("body does not fit the layout")).alias("message"))
    return bad.join(requests.select("request_id", "url"), "request_id", "left").select(
        *KEYS, "url", "kind", "status", "message")
