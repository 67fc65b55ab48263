"""Column expressions for API requests and responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error kinds of the API load.
BLANK_URL = "BLANK_URL"
HTTP = "HTTP"
TRANSPORT = "TRANSPORT"
INVALID_JSON = "INVALID_JSON"
SCHEMA_MISMATCH = "SCHEMA_MISMATCH"

# A character that is neither Unicode white space nor one of the separators U+001C-U+001F,
# which Python's str.strip() also treats as white space.
_VISIBLE = r"(?U)[^\s\x{1C}-\x{1F}]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(url: Column | str) -> Column:
    """True for a null URL or one made only of white space (tab, newline, U+3000 ...)."""
    u = _c(url)
    return u.isNull() | ~u.rlike(_VISIBLE)


def is_success(status: Column | str) -> Column:
    s = _c(status)
    return s.isNotNull() & (s >= 200) & (s <= 299)


def is_json_object(body: Column | str) -> Column:
    """True when the text is one well-formed JSON object (not an array, scalar or null)."""
    return F.json_object_keys(_c(body)).isNotNull()
