"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds the majority bits of its shingles'
hashes.  To find fingerprints within ``radius`` bits of each other, each bit
position gets a nonzero vector of ``radius + 1`` bits, and each nonzero vector
v of that length gives a mask of the positions whose vector has an odd
product with v.  Any ``radius`` positions leave some v orthogonal to all of
theirs, so two fingerprints that differ there agree under v's mask: no pair
within the radius is missed.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import as_bytes, folded_words
from keyedflow.llm.graphs import smallest_reachable
from keyedflow.session import materialize

BITS = 64


def shingle_hashes(text: bytes, words_per_shingle: int, seed: int) -> np.ndarray:
    """XXH64 of each run of words, A-Z lower-cased, joined by single spaces;
    a shorter text is one shingle, an empty one has none."""
    words = folded_words(text)
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    first_ends = ends[words_per_shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b - 1], seed)
                     for a, b in zip(itertools.chain((0,), ends), first_ends)], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the hashes."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")
    votes = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(votes, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, seed: int = 42,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each row."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            prints = np.array([majority_bits(shingle_hashes(t, words_per_shingle, seed))
                               for t in as_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))],
                ["doc_id", "fingerprint"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """One mask for each nonzero vector of ``radius + 1`` bits."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if (v & (i % vectors + 1)).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links_in_bucket(prints: np.ndarray, radius: int):
    """Links that join each group of prints in a bucket to its first member.

    Every print is compared once with those not reached yet, so a bucket of
    n near copies gives n - 1 links, never all pairs."""
    rest = prints
    while len(rest) > 1:
        root, waiting, rest = rest[0], [rest[:1]], rest[1:]
        while waiting and len(rest):
            for one in waiting.pop():
                near = np.bitwise_count(rest ^ one) <= radius
                if near.any():
                    found, rest = rest[near], rest[~near]
                    waiting.append(found)
                    yield found, root


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within
    ``radius`` bits of each other, directly or through others."""
    tables = F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"),
                 F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(covering_masks(radius))]))
    dealt = (prints.select("fingerprint", tables.alias("t"))
             .select("t.table", "t.key", "fingerprint"))

    def run(batches):
        def buckets():
            held, now = [], None
            for batch in batches:
                table = batch.column("table").to_numpy()
                key = batch.column("key").to_numpy()
                value = batch.column("fingerprint").to_numpy().view(np.uint64)
                cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(table) != 0)) + 1
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(key)]):
                    if a == b:
                        continue
                    if now != (table[a], key[a]):
                        if len(held) > 1 or held and len(held[0]) > 1:
                            yield np.concatenate(held)
                        held, now = [], (table[a], key[a])
                    held.append(value[a:b])
            if held:
                yield np.concatenate(held)

        for bucket in buckets():
            for found, root in _links_in_bucket(bucket, radius):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)),
                     pa.array(np.full(len(found), root, np.uint64).view(np.int64))], ["a", "b"])

    return (dealt.repartition("table", "key").sortWithinPartitions("table", "key")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3,
                          seed: int = 42, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``: the smallest id reachable over links of at most
    ``radius`` differing bits, its own included.

    Texts without words (null ones too) have fingerprint zero and are linked
    like any other.  A null id is never a component's id unless the component
    has no other.
    """
    prints = materialize(fingerprints(docs, words_per_shingle, seed, id_col, text_col),
                         "simhash-prints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                           "simhash-distinct")
    groups = smallest_reachable(near_links(distinct, radius))
    grouped = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(ids, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
