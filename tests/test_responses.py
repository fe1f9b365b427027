"""Tests for parsing device API responses. All bodies are synthetic, and many are malformed."""

from leaselight.operators.calls import parse_responses

UNREADABLE = ("UNREADABLE", "UNKNOWN")
CASES = {
    '{"error":{"code":"A"},"x":1,"x":2}': ("A", "UNKNOWN"),
    '{"unit":{"a":1,"a":2,"firmware":"1"},"error":{"code":"A","code":"B"}}': ("B", "1"),
    '{"error":{"code":{"x":1,"x":2}},"unit":{"firmware":"1"}}': ("UNKNOWN", "1"),
    '{"error":[{"code":"A"}],"unit":{"firmware":2}}': ("UNKNOWN", "UNKNOWN"),
    '{"error":{"code":"A"},"x":1,"x":2} x': UNREADABLE,
    '{"error":{"code":"A"},"x":NaN}': UNREADABLE,
    '{"error":{"code":"A"},"x":01}': UNREADABLE,
    '{"error":{"code":"A"},"x":"\\q"}': UNREADABLE,
    '{"error":{"code":"A"},"x":"two\nlines"}': UNREADABLE,
    '{"error":{"code":"A"},}': UNREADABLE,
    '"{}"': UNREADABLE,
}


def test_allows_duplicate_keys_but_requires_single_valid_json_object(spark):
    calls = spark.createDataFrame(
        [(body,) for body in CASES], "response string"
    ).coalesce(1)

    parsed = parse_responses(calls).collect()

    assert {row.response: (row.error_code, row.firmware) for row in parsed} == CASES
