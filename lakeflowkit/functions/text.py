"""Column expressions for line-oriented text.

A token is a piece of a line between single spaces (U+0020). Empty pieces are kept, so an
empty line is one empty token and a double space yields an empty token; tabs, CR,
punctuation and case stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(col: Column | str) -> Column:
    """The line's tokens, as an array; ``limit=-1`` keeps trailing empty pieces."""
    return F.split(_c(col), SPACE, -1)


def token_count(col: Column | str) -> Column:
    """Tokens in a line without building the array: one more than its spaces."""
    c = _c(col)
    return F.length(c) - F.length(F.replace(c, F.lit(SPACE), F.lit(""))) + 1


def contains_literal(col: Column | str, term: str) -> Column:
    """Case-sensitive literal substring test, with no pattern characters."""
    return _c(col).contains(F.lit(term))


def is_empty_line(col: Column | str) -> Column:
    return _c(col) == F.lit("")
