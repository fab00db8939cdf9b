"""Generator determinism and the column helpers on hand-made rows."""

import re


from keyedflow.functions import (java_string_hash,
                                 utf16_parity)
from keyedflow.sources.generator import synthetic_records


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_generator_is_deterministic_and_well_formed(spark):
    a = synthetic_records(spark, 500, seed=7, partitions=3).collect()
    b = synthetic_records(spark, 500, seed=7, partitions=11).collect()
    assert sorted(a) == sorted(b)
    assert len({r["seq"] for r in a}) == 500
    pat = re.compile(r"^[0-9A-Z]{10}$")
    assert all(pat.match(r["key"]) and pat.match(bytes(r["value"]).decode()) for r in a)
    assert synthetic_records(spark, 50, seed=8).collect() != synthetic_records(spark, 50, seed=7).collect()


# Made-up keys for the test: empty, ASCII, CJK, emoji (a surrogate pair),
# composed and decomposed accents, white space and a comma.
KEYS = ["", "0", "1", "AB", "0123456789", "ZZZZZZZZZY", "polygenelubricants", "重复", "😀",
        "a😀", "é", "é", " ", "\t", "a,b", "null"]


def test_parity_and_hash_match_java_string_hash(spark):
    df = spark.createDataFrame([(k,) for k in KEYS] + [(None,)], "key string")
    rows = df.select("key", utf16_parity("key").alias("p"), java_string_hash("key").alias("h")).collect()
    for r in rows:
        k = r["key"] or ""
        assert r["h"] == java_hash(k), k
        assert r["p"] == java_hash(k) % 2, k
