"""Network pulls run on the executors: API GETs and feed-object copies.

Requests are spread over ``partitions`` tasks (which also bounds concurrency against the
remote side), each task fetching its rows one after another with a timeout. Failures
become rows (an HTTP status with its body, or a transport error), never job failures.

Fetching is a side effect, so callers write the result once (``land_*``) and read the
landed table afterwards; any later action then re-reads storage instead of the network.
The transport is a plain function, so tests and offline runs can inject one.
"""

from __future__ import annotations

import datetime as _dt
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflowkit.functions.api import is_blank

# Functions below run inside executor tasks; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (status or None, body bytes or None, error text or None)
Transport = Callable[[str, float], tuple]

RESPONSE_SCHEMA = ("request_id long, url string, attempt int, fetched_at timestamp, "
                   "status int, body string, error string")
LANDED_NAME = "feed"
"""Every object lands under this name: by their own, readers would skip some (a leading
underscore) and decompress others (``.gz``)."""
PULL_SCHEMA = ("run_id long, feed string, source_url string, landed_path string, "
               "n_bytes long, fetch_status int, error string")


def urllib_get(url: str, timeout: float) -> tuple:
    """GET ``url``: ``(status, body, None)`` for any HTTP answer, ``(None, None, why)`` else."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.status, r.read(), None
    except urllib.error.HTTPError as e:
        try:
            return e.code, e.read(), None
        except Exception as broken:  # the answer's body never fully arrived
            return e.code, None, f"{type(broken).__name__}: {broken}"
    except Exception as e:  # DNS, refused, timeout, bad scheme ...
        return None, None, f"{type(e).__name__}: {e}"


def _now() -> pd.Timestamp:
    return pd.Timestamp(_dt.datetime.now(_dt.timezone.utc))


ANSWER_CHARS = 1 << 23
"""A task hands its answers on whenever they hold this much text, so its memory does not grow with their number."""


def _fetch_batches(timeout: float, transport: Transport):
    def table(out: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(out, columns=["request_id", "url", "attempt", "fetched_at",
                                          "status", "body", "error"]).astype(
            {"status": "Int32", "attempt": "int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out, held = [], 0
            for rid, url, attempt in zip(pdf["request_id"], pdf["url"], pdf["attempt"]):
                at = _now()
                status, body, error = transport(url, timeout)
                text = None if body is None else body.decode("utf-8", errors="replace")
                out.append((rid, url, attempt, at, status, text, error))
                held += len(url) + len(text or "")
                if held >= ANSWER_CHARS:
                    yield table(out)
                    out, held = [], 0
            yield table(out)
    return run


def fetch_urls(requests: DataFrame, timeout: float = 30.0, partitions: int | None = None,
               transport: Transport = urllib_get) -> DataFrame:
    """GET every non-blank ``url`` of ``requests`` (``request_id, url`` and optionally the
    ``attempt`` number, 1 if absent) from the executors.

    Blank URLs are never requested. Returns ``request_id, url, attempt, fetched_at, status,
    body, error`` lazily; land it once with a write before using it twice. To retry, pass
    the failed requests with their next attempt number.
    """
    if timeout is None or timeout <= 0:
        raise ValueError("a positive timeout is required")
    attempt = F.col("attempt") if "attempt" in requests.columns else F.lit(1)
    valid = requests.where(~is_blank("url")).select("request_id", "url",
                                                    attempt.cast("int").alias("attempt"))
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return valid.repartition(n, "request_id").mapInPandas(
        _fetch_batches(timeout, transport), RESPONSE_SCHEMA)


def urllib_open(url: str, timeout: float) -> tuple:
    """Open ``url`` for streaming: ``(status, readable, None)`` or ``(status|None, None, why)``."""
    import urllib.error
    import urllib.request

    try:
        r = urllib.request.urlopen(url, timeout=timeout)
        return r.status, r, None
    except urllib.error.HTTPError as e:
        return e.code, None, f"HTTP {e.code}"
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}"


def _copy_batches(landing: str, timeout: float, opener: Callable, chunk: int = 1 << 20):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import posixpath
        import uuid

        import pyarrow.fs as pafs

        fs, root = pafs.FileSystem.from_uri(landing)
        for pdf in batches:
            out = []
            for run_id, feed, url in zip(pdf["run_id"], pdf["feed"], pdf["source_url"]):
                path, n_bytes = None, None
                status, stream, error = ((None, None, "no source url") if url is None
                                         else opener(url, timeout))
                if stream is not None:
                    final_dir = f"{root}/run_id={run_id}"
                    tmp = f"{root}/_incoming/{run_id}-{uuid.uuid4().hex}"
                    fs.create_dir(posixpath.dirname(tmp), recursive=True)
                    n = 0
                    try:
                        with stream, fs.open_output_stream(tmp) as f:
                            while block := stream.read(chunk):
                                f.write(block)
                                n += len(block)
                        fs.create_dir(final_dir, recursive=True)
                        fs.move(tmp, f"{final_dir}/{LANDED_NAME}")
                        path, n_bytes = f"{final_dir}/{LANDED_NAME}", n
                    except Exception as e:  # a broken transfer lands nothing
                        error = f"{type(e).__name__}: {e}"
                out.append((run_id, feed, url, path, n_bytes, status, error))
            yield pd.DataFrame(out, columns=["run_id", "feed", "source_url", "landed_path",
                                             "n_bytes", "fetch_status", "error"]).astype(
                {"fetch_status": "Int32", "n_bytes": "Int64"})
    return run


def pull_feeds(manifest: DataFrame, landing: str, timeout: float = 60.0,
               partitions: int | None = None, opener: Callable = urllib_open) -> DataFrame:
    """Copy each manifest run's ``source_url`` object to ``landing/run_id=<id>/``.

    An object is written under a temporary name and moved into place only when complete, so
    a half-copied file is never seen by the stage that reads the landing zone; objects are
    streamed in chunks, never held whole in memory. Returns one outcome row per run
    (``landed_path`` null when nothing landed).
    """
    n = partitions or int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = manifest.select("run_id", "feed", F.col("source_url"))
    return rows.repartition(n, "run_id").mapInPandas(
        _copy_batches(landing.rstrip("/"), timeout, opener), PULL_SCHEMA)
