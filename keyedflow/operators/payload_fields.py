"""Which fields opaque payloads hold: a table function that turns each message into
zero or more typed fields and counts them where it finds them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, functions as F, types as T
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

#: Distinct fields that a task counts before it hands them on.
FIELDS_HELD = 100_000

#: What a partition's rows are replaced by.
COUNTED = [T.StructField(name, kind) for name, kind in (
    ("field", T.StringType()), ("type", T.StringType()), ("messages", T.LongType()),
    ("first_seen", T.TimestampType()), ("last_seen", T.TimestampType()))]

_KINDS = {str: "string", bool: "boolean", type(None): "null", list: "array", tuple: "object", float: "number"}


def _not_json(constant: str):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=lambda digits: 0.0, parse_float=lambda digits: 0.0,
                            parse_constant=_not_json)


def payload_fields(value: bytes | None) -> set[tuple[str | None, str | None]]:
    """(name, type) of each member of the one JSON object that a payload holds;
    (None, None) for any other payload, also one nested too deeply to be read."""
    try:
        found = _DECODER.decode((value or b"").decode())
    except (ValueError, RecursionError):
        found = None
    if not isinstance(found, tuple):
        return {(None, None)}
    # An escape can stand for half a character, which no text can hold.
    return {(name.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), _KINDS[type(member)])
            for name, member in found}


@F.udtf
class CountFields:
    """Takes a partitioned table with ``value`` and ``timestamp``.  Returns the other columns, the
    same throughout a partition, with ``field``, ``type``, ``messages``, ``first_seen`` and ``last_seen``."""

    @staticmethod
    def analyze(messages: AnalyzeArgument) -> AnalyzeResult:
        kept = [f for f in messages.dataType.fields if f.name not in ("value", "timestamp")]
        return AnalyzeResult(T.StructType(kept + COUNTED))

    def __init__(self):
        self.seen, self.kept = {}, ()

    def eval(self, message: Row):
        self.kept = tuple(message[c] for c in message.__fields__ if c not in ("value", "timestamp"))
        at = message["timestamp"]
        for field in payload_fields(message["value"]):
            count, first, last = self.seen.get(field, (0, at, at))
            self.seen[field] = (count + 1, min(first, at), max(last, at))
        if len(self.seen) > FIELDS_HELD:
            yield from self.terminate()

    def terminate(self):
        for field, counted in self.seen.items():
            yield (*self.kept, *field, *counted)
        self.seen = {}


def count_payload_fields(messages: DataFrame, by: str, spread: int = 64) -> DataFrame:
    """How many ``messages`` (with ``value`` and ``timestamp``) of each value of ``by`` hold a field, by
    name and type, and when first and last.  Each value's messages are spread over ``spread`` tasks."""
    rows = messages.select(by, "value", "timestamp", F.pmod(F.xxhash64("value", "timestamp"), F.lit(spread)).alias("part"))
    return (CountFields(rows.asTable().partitionBy(by, "part")).groupBy(by, "field", "type")
            .agg(F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen")))
