"""Column expressions that turn a line of a policy feed into typed columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The columns of a policy line, in file order.
POLICY_COLUMNS = {
    "policy_id": "bigint", "holder_name": "string", "region": "string", "county": "string",
    "sum_insured": "bigint", "premium": "decimal(18,2)", "policy_start": "date",
    "channel": "string", "notes": "string",
}

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WRITTEN_AS = {
    "bigint": r"\A-?[0-9]+\z",
    "decimal(18,2)": r"\A-?[0-9]+(?:\.[0-9]{1,2})?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def csv_fields(line: Column, count: int) -> Column:
    """The fields of a comma-separated line; null unless there are ``count``.

    A field wholly in double quotes may hold commas, and two quotes in it mean one. A quote
    anywhere else makes the line null, and one trailing CR is not part of it.
    """
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    record = F.concat(F.lit(","), text)  # now no field is matched by nothing

    def content(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).otherwise(field)
    fields = F.regexp_extract_all(record, F.lit(f",({_FIELD})"), F.lit(1))
    # Most lines hold no quote and are simply split, in a fraction of the time.
    return F.when(line.rlike(rf'\A[^",]*+(?:,[^",]*+){{{count - 1}}}\z'), F.split(text, ",", -1)).when(
        line.contains('"') & record.rlike(rf"\A(?:,{_FIELD}){{{count}}}\z"), F.transform(fields, content))


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind == "date":
        turned = F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
        text = F.when(text.contains("/"), turned).otherwise(text)
    return F.when(text.rlike(_WRITTEN_AS[kind]), text.try_cast(kind))


def policy(fields: Column) -> Column:
    """The fields of a line as a struct of ``POLICY_COLUMNS``, an empty field as null.

    Null if the line had no such fields, no policy id, or a value that does not fit its type.
    """
    texts = {name: F.nullif(fields[i], F.lit("")) for i, name in enumerate(POLICY_COLUMNS)}
    values = {name: _typed(texts[name], kind) for name, kind in POLICY_COLUMNS.items()}
    fits = (texts[n].isNull() | values[n].isNotNull() for n, kind in POLICY_COLUMNS.items() if kind != "string")
    good = reduce(Column.__and__, fits, fields.isNotNull() & values["policy_id"].isNotNull())
    # Spark would read every value twice if the struct stood in a branch of ``when``.
    return F.get(F.array(F.struct(*(v.alias(n) for n, v in values.items()))), F.when(good, 0))
