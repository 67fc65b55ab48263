"""What made-up answers hold beside the declared layout."""

from datetime import datetime

from lakeflowkit.functions.api_schema import DECLARED, DECLARED_LEAVES
from lakeflowkit.operators.api_layout import declared_types, layout_drift

RESPONSES = "request_id bigint, attempt int, fetched_at timestamp, status int, body string, error string"


def test_declared_paths_are_those_of_the_table():
    types = declared_types(DECLARED)
    leaves = {p for p, t in types.items() if t in ("string", "integer")}
    assert leaves == {p.replace("r.", "results[].", 1) if p.startswith("r.") else p for p, _ in DECLARED_LEAVES}
    assert (types["results"], types["results[]"], types["info"]) == ("array", "object", "object")


def test_only_what_the_layout_lacks_is_listed(spark):
    bodies = [
        '{"results": [{"nat": "X", "email": null, "dob": {"age": 3}}], "info": null}',
        '{"results": [{"nat": 5, "dob": {"age": 3.0}}, {"nat": 6, "dob": {"age": 1e2}}, "x"], "Info": {}}',
        '{"a.b": true, "a": {"b": null, "c": [[1], [2.5, null]]}, "results": {"nat": "X"}}',
        '{"results": [{"dob": 7}], "": 1, "é\\ud800": ""}',
        '[{"not": "an object"}]', "<html>", '{"a": 1} x', '{"n": NaN}', "", None]
    rows = [(i, 1, datetime(2024, 1, 20 - i), 200, b, None) for i, b in enumerate(bodies)]
    rows += [rows[1], (50, 1, datetime(2024, 1, 1), 404, '{"lost": 1}', None), (51, 1, datetime(2024, 1, 1), None, None, "e"),
             (52, 2, datetime(2024, 1, 2), 204, '{"results": [{"nat": 1}]}', None)]
    got = {(r.path, r.json_type): (r.declared_type, r.responses, r.occurrences, r.first_seen.day)
           for r in layout_drift(spark.createDataFrame(rows, RESPONSES).repartition(3)).collect()}
    assert got == {
        ("results[].nat", "integer"): ("string", 2, 3, 2), ("results[].dob.age", "number"): ("integer", 1, 2, 19),
        ("results[]", "string"): ("object", 1, 1, 19), ("Info", "object"): (None, 1, 1, 19),
        ("a.b", "boolean"): (None, 1, 1, 18), ("a", "object"): (None, 1, 1, 18), ("a.b", "null"): (None, 1, 1, 18),
        ("a.c", "array"): (None, 1, 1, 18), ("a.c[]", "array"): (None, 1, 2, 18), ("a.c[][]", "integer"): (None, 1, 1, 18),
        ("a.c[][]", "number"): (None, 1, 1, 18), ("a.c[][]", "null"): (None, 1, 1, 18),
        ("results", "object"): ("array", 1, 1, 18), ("results.nat", "string"): (None, 1, 1, 18),
        ("results[].dob", "integer"): ("object", 1, 1, 17), ("é?", "string"): (None, 1, 1, 17),
        ("", "integer"): (None, 1, 1, 17)}
