"""Fields of opaque payloads, counted where they are found."""

import json

import pytest

from keyedflow.operators import payload_fields as pf
from keyedflow.plans import reports


# Made-up payloads with the fields they hold; (None, None) marks those without a JSON object.
@pytest.mark.parametrize("payload, fields", [
    (b' {"a": 1, "b": "x", "a": 2.5, "a": null} ', {("a", "number"), ("b", "string"), ("a", "null")}),
    (b'{"a": true, "o": {"in": 1}, "l": [{}], "": -0}', {("a", "boolean"), ("o", "object"), ("l", "array"), ("", "number")}),
    (b'{"\\u0061": 1e999, "n": ' + b"9" * 5000 + b"}", {("a", "number"), ("n", "number")}),
    (b"{}", set()), (b"", {(None, None)}), (None, {(None, None)}), (b"[]", {(None, None)}), (b'"x"', {(None, None)}),
    (b'{"a": NaN}', {(None, None)}), (b'{"a": 1} {}', {(None, None)}), (b'{"a": "\xff"}', {(None, None)}),
    (b"{'a': 1}", {(None, None)}), (b'{"a": ' + b"[" * 200_000, {(None, None)})])
def test_fields_of_one_payload(payload, fields):
    assert pf.payload_fields(payload) == fields


@pytest.mark.parametrize("held", [pf.FIELDS_HELD, 1])
def test_report_counts_each_message_once(spark, odd_dir, held, monkeypatch):
    monkeypatch.setattr(pf, "FIELDS_HELD", held)
    messages = {(r["topic"], r["partition"], r["offset"]): r for r in spark.read.parquet(f"{odd_dir}/bus_messages.parquet").collect()}
    want = {}
    for (topic, *_), r in messages.items():
        try:
            found = json.loads(bytes(r["value"] or b"").decode())
        except ValueError:
            found = None
        kinds = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}
        fields = [(name, kinds[type(v)]) for name, v in found.items()] if isinstance(found, dict) else [(None, None)]
        for field in fields:
            want.setdefault((topic, *field), []).append(r["timestamp"])
    got = {tuple(r) for r in reports.payload_field_report(spark, odd_dir).collect()}
    assert got == {(*k, len(at), min(at), max(at)) for k, at in want.items()}
