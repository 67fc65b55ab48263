"""A plain-Python statement of the API load, used to check the Spark jobs row by row.

It parses each body with ``json`` and walks the layout by hand: integer positions must hold
JSON integers (not text, not floats, not booleans), objects must be objects, ``results`` a
list; text positions take JSON strings as they are.
"""

from __future__ import annotations

import json
import re

INT64 = (-(1 << 63), (1 << 63) - 1)
PERSON_INT_PATHS = {("postcode",), ("location", "street", "number"), ("dob", "age"),
                    ("registered", "age")}
PERSON_OBJECTS = {("name",), ("location",), ("location", "street"), ("coordinates",),
                  ("coordinates", "timezone"), ("login",), ("dob",), ("registered",), ("id",),
                  ("picture",)}
NESTED_INT_PATHS = {("location", "street", "number"), ("dob", "age"), ("registered", "age")}
NESTED_OBJECTS = {("name",), ("location",), ("location", "street"),
                  ("location", "coordinates"), ("location", "timezone"), ("login",), ("dob",),
                  ("registered",), ("id",), ("picture",)}

LEAVES = [("gender",), ("name", "title"), ("name", "first"), ("name", "last"),
          ("location", "street", "name"), ("location", "street", "number"), ("city",),
          ("state",), ("country",), ("postcode",), ("coordinates", "latitude"),
          ("coordinates", "longitude"), ("coordinates", "timezone", "offset"),
          ("coordinates", "timezone", "description"), ("email",), ("login", "uuid"),
          ("login", "username"), ("login", "password"), ("login", "salt"), ("login", "md5"),
          ("login", "sha1"), ("login", "sha256"), ("dob", "date"), ("dob", "age"),
          ("registered", "date"), ("registered", "age"), ("phone",), ("cell",), ("id", "name"),
          ("id", "value"), ("picture", "large"), ("picture", "medium"),
          ("picture", "thumbnail"), ("nat",)]
NESTED_PLACES = {("city",): ("location", "city"), ("state",): ("location", "state"),
                 ("country",): ("location", "country"), ("postcode",): ("location", "postcode"),
                 ("coordinates", "latitude"): ("location", "coordinates", "latitude"),
                 ("coordinates", "longitude"): ("location", "coordinates", "longitude"),
                 ("coordinates", "timezone", "offset"): ("location", "timezone", "offset"),
                 ("coordinates", "timezone", "description"):
                     ("location", "timezone", "description")}


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def _get(d, path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def _person_fits(p, nested: bool) -> bool:
    if p is None:
        return True
    if not isinstance(p, dict):
        return False
    objects = NESTED_OBJECTS if nested else PERSON_OBJECTS
    ints = NESTED_INT_PATHS if nested else PERSON_INT_PATHS
    for path in objects:
        v = _get(p, path)
        if v is not None and not isinstance(v, dict):
            return False
    for path in ints:
        v = _get(p, path)
        if v is not None and not _is_int(v):
            return False
    return True


def classify(status, body, nested: bool = False):
    """(kind, doc): kind None for a fitting body, else INVALID_JSON / SCHEMA_MISMATCH."""
    if body is None:
        return "INVALID_JSON", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "INVALID_JSON", None
    if not isinstance(doc, dict):
        return "INVALID_JSON", None
    results, info = doc.get("results"), doc.get("info")
    if results is not None and not isinstance(results, list):
        return "SCHEMA_MISMATCH", None
    if info is not None:
        if not isinstance(info, dict):
            return "SCHEMA_MISMATCH", None
        for k in ("results", "page"):
            if info.get(k) is not None and not _is_int(info[k]):
                return "SCHEMA_MISMATCH", None
    for p in results or []:
        if not _person_fits(p, nested):
            return "SCHEMA_MISMATCH", None
    return None, doc


def _text(v):
    return v if v is None or isinstance(v, str) else json.dumps(v)


def flat_rows(responses, nested: bool = False):
    """(request_id, attempt, pos, 38 leaves...) for every person of every fitting response.

    ``responses`` is an iterable of (request_id, attempt, status, body), already distinct.
    """
    out = []
    for rid, att, status, body in responses:
        if status is None or not 200 <= status <= 299:
            continue
        kind, doc = classify(status, body, nested)
        if kind is not None:
            continue
        info = doc.get("info") or {}
        for pos, p in enumerate(doc.get("results") or []):
            leaves = []
            for path in LEAVES:
                src = NESTED_PLACES.get(path, path) if nested else path
                v = _get(p, src) if p is not None else None
                if path in (("location", "street", "number"), ("dob", "age"),
                            ("registered", "age")) or (path == ("postcode",) and not nested):
                    leaves.append(v)
                else:
                    leaves.append(_text(v))
            leaves += [_text(info.get("seed")), info.get("page"), info.get("results"),
                       _text(info.get("version"))]
            out.append((rid, att, pos, *leaves))
    return out


def error_kinds(requests, responses, nested: bool = False):
    """{(request_id, attempt): kind} over blank URLs, failed fetches and unfit bodies."""
    blank = {rid: url for rid, url in requests if url is None or url.strip() == ""}
    out = {(rid, None): "BLANK_URL" for rid in blank}
    for rid, att, status, body in responses:
        if status is None:
            out[(rid, att)] = "TRANSPORT"
        elif not 200 <= status <= 299:
            out[(rid, att)] = "HTTP"
        else:
            kind, _ = classify(status, body, nested)
            if kind:
                out[(rid, att)] = kind
    return out


INT32 = (-(1 << 31), (1 << 31) - 1)
# Flat leaf index (0-based, after request_id, attempt, pos) that each user_data column takes.
TABLE_SOURCES = list(range(34)) + [34, 36, 35, 37]
INT_COLUMNS = {5, 9, 23}
TEXT_FROM_INT = {25, 35, 36}


def user_rows(flat, nested: bool = False):
    """user_data rows from :func:`flat_rows` output, by name, with the table's types."""
    out = []
    for row in flat:
        leaves = row[3:]
        vals = []
        for i, src in enumerate(TABLE_SOURCES):
            v = leaves[src]
            if i in INT_COLUMNS:
                if i == 9 and nested:
                    t = None if v is None else v.strip()
                    v = int(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) else None
                v = v if v is None or INT32[0] <= v <= INT32[1] else None
            elif i in TEXT_FROM_INT:
                v = None if v is None else str(v)
            vals.append(v)
        out.append(tuple(vals))
    return out


def median(values):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    m = len(vals) // 2
    return float(vals[m]) if len(vals) % 2 else (vals[m - 1] + vals[m]) / 2
