"""Replies must be one JSON value from start to end."""

from __future__ import annotations

from ledgerlens.functions import json as js


def test_only_whole_json_is_accepted(spark):
    # Made-up replies.
    texts = ['{"a": 1}', ' {"a": [1, 2]} ', '{"a": 1} Hope this helps!', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1', "", None,
             '{"a": 1, "a": 2}', '{"a": 01}', '{"a": NaN}', "[" * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, raw string")
    got = df.select("i", js.is_object(js.parse(js.exact(df.raw))).alias("ok")).orderBy("i").collect()
    assert [r.ok for r in got] == [True, True, False, False, False, False, False, False,
                                    True, False, False, False]


def test_values_keep_their_text(spark):
    # Made-up values, with their text and whether they count as true.
    values = {'5.0': ("5.0", True), '1e2': ("1e2", True), '-0.0': ("-0.0", False), '0e5': ("0e5", False), '12345678901234567890123': ("12345678901234567890123", True),
              '"5.0"': ("5.0", True), '"0"': ("0", True), '""': ("", False), 'true': ("true", True), 'false': ("false", False), 'null': (None, False),
              '[1.50, "2"]': ('[1.50,"2"]', True), '{"b": 1E3}': ('{"b":1E3}', True), '[]': ("[]", False), '{}': ("{}", False), '"\\ud83d\\ude00 é"': ("😀 é", True)}
    df = spark.createDataFrame([(k, f'{{"a": "old", "a": {k}}}') for k in values], "k string, raw string")
    value = js.field(js.parse(js.exact(df.raw)), "a")
    assert {r.k: (r.text, r.true) for r in df.select("k", js.text(value).alias("text"), js.truthy(value).alias("true")).collect()} == values
