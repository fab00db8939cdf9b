"""Find phrases of test sets in training text with an FM-index of each shard.

A shard is a few megabytes of whole texts.  Its words become numbers: one for
each word of the test phrases, one for all others.  A phrase can only lie in a
stretch of test words that is at least as long as the shortest phrase, so only such
stretches enter the index; nothing that could match is left out.  All phrases
are searched backwards at once, by ranks in a wavelet tree, and each occurrence
is traced to the next sampled suffix position.

Shards are built and searched where Spark reads the texts: no text is shuffled.
"""

from __future__ import annotations

import re
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyedflow.llm.common import as_bytes, by_size, data_size

BYTES_PER_SHARD = 8 << 20
#: Text of test items that goes to all tasks at a time.
BYTES_PER_BLOCK = 2 << 20
#: One suffix position in so many is stored.
SAMPLED = 16

FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"

#: Lower-cases A-Z; every ASCII character but letters and digits becomes a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))
_END_OF_TEXT = b"."


def _changes(values: np.ndarray) -> np.ndarray:
    """Which entries differ from the one before; the first does."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The places of ``codes`` in the order of the suffixes that start there.

    The last code must be 0 and all others larger.  Suffixes are sorted by as many
    codes as fit in one number; only those still alike are sorted again, by twice
    as many codes each time."""
    n, bits = len(codes), max(1, int(codes.max()).bit_length())
    ahead = min(n, 62 // bits)
    key = np.zeros(n, np.int64)
    for i in range(ahead):
        key <<= bits
        key[:n - i] |= codes[i:]
    order = np.argsort(key, kind="stable")
    new = _changes(key[order])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while not new.all():
        alike = np.flatnonzero(~new | np.append(~new[1:], False))
        places = order[alike]
        key = rank[places] * n + rank[places + ahead]
        again = np.argsort(key, kind="stable")
        order[alike] = places = places[again]
        new[alike] = fresh = _changes(key[again])
        rank[places] = alike[np.maximum.accumulate(np.where(fresh, np.arange(len(alike)), 0))]
        ahead *= 2
    return order


class Bits:
    """Bits with the number of ones before any place."""

    def __init__(self, flags: np.ndarray):
        padded = np.zeros(len(flags) // 64 * 64 + 64, bool)
        padded[:len(flags)] = flags
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class FmIndex:
    """Finds sequences of positive codes in a text of such codes."""

    def __init__(self, text: np.ndarray):
        codes = np.append(text, 0)
        order = suffix_order(codes)
        self.size = len(codes)
        self.tree: list[tuple[int, Bits, int]] = []
        column = codes[order - 1]
        for shift in reversed(range(int(codes.max()).bit_length())):
            ones = (column >> shift & 1).astype(bool)
            self.tree.append((shift, Bits(ones), self.size - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        known = np.arange(codes.max() + 1)
        smaller = np.cumsum(np.bincount(codes)) - np.bincount(codes)
        self.offset = smaller - self._down(known, np.zeros(len(known), np.int64))
        self.sampled = Bits(order % SAMPLED == 0)
        self.places = order[order % SAMPLED == 0]

    def _down(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each code's path through the tree takes a place."""
        for shift, bits, zeros in self.tree:
            ones = bits.rank(at)
            at = np.where(codes >> shift & 1, zeros + ones, at - ones)
        return at

    def _one_earlier(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one place earlier in the text."""
        code = np.zeros(len(rows), np.int64)
        for shift, bits, zeros in self.tree:
            one, ones = bits[rows], bits.rank(rows)
            rows = np.where(one, zeros + ones, rows - ones)
            code |= one.astype(np.int64) << shift
        return self.offset[code] + rows

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, place) of every occurrence.  A row of ``phrases`` is a phrase;
        shorter ones have zeros in front."""
        live = np.arange(len(phrases))
        first, end = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:
            code = column[live]
            inside = code < len(self.offset)
            live, code = live[inside], code[inside]
            low, high = first[live], end[live]
            first[live] = np.where(code > 0, self.offset[code] + self._down(code, low), low)
            end[live] = np.where(code > 0, self.offset[code] + self._down(code, high), high)
            live = live[first[live] < end[live]]
        count = (end - first)[live]
        rows = np.repeat(first[live] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(live, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        out, open_ = np.empty(len(rows), np.int64), np.arange(len(rows))
        for steps in range(SAMPLED):
            known = self.sampled[rows]
            out[open_[known]] = self.places[self.sampled.rank(rows[known])] + steps
            open_, rows = open_[~known], self._one_earlier(rows[~known])
        return out


class Phrases(NamedTuple):
    """Test phrases as rows of word numbers, from 2 on, with zeros in front of shorter
    ones (0 also marks the end of a text, and 1 stands for all other words);
    ``items[owners[a]:owners[a + 1]]`` are the items that hold phrase a."""
    numbers: dict[bytes, int]
    phrases: np.ndarray
    items: list[str]
    owners: np.ndarray


def test_phrases(items: list[tuple[str, str]], words_per_phrase: int) -> Phrases:
    """All phrases of so many words in the texts of (item, text); a shorter text is
    one phrase and a text without words none."""
    numbers, held = {_END_OF_TEXT: 0}, {}
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in text.encode().translate(_PLAIN).split()]
        for at in range(max(min(len(words), 1), len(words) - words_per_phrase + 1)):
            held.setdefault(tuple(words[at:at + words_per_phrase]), set()).add(item)
    rows = np.array([(0,) * (words_per_phrase - len(p)) + p for p in held], np.int64)
    named = [[i for i in owners if i is not None] for owners in held.values()]
    return Phrases(numbers, rows.reshape(-1, words_per_phrase), [i for owners in named for i in owners],
                   np.cumsum([0] + [len(owners) for owners in named]))


def search_shard(texts: list[bytes], tests: Phrases) -> list[tuple[int, np.ndarray, list[str]]]:
    """For each text its number of words, the merged spans of words inside test
    phrases, and the items these belong to."""
    words = (b" %b " % _END_OF_TEXT).join([t.translate(_PLAIN) for t in texts] + [b""]).split()
    codes = np.fromiter(map(tests.numbers.get, words, repeat(1)), np.int64, len(words))
    del words
    ends = np.flatnonzero(codes == 0)
    starts = np.append(0, ends + 1)
    sizes = (tests.phrases > 0).sum(axis=1)
    hits = [np.empty(0, np.int64)] * 2
    if len(sizes):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], codes > 1, [0]]).astype(np.int8))).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= sizes.min()]
        # Each stretch is followed by one code that no phrase has.
        length = edges[:, 1] - edges[:, 0] + 1
        origin = np.repeat(edges[:, 0] - np.cumsum(length) + length, length) + np.arange(length.sum())
        if len(origin):
            text = np.append(codes, 1)[origin]
            text[np.cumsum(length) - 1] = 1
            phrase, place = FmIndex(text).search(tests.phrases)
            hits = [phrase, origin[place]]
    phrase, place = hits
    depth = np.zeros(len(codes) + 1, np.int64)
    np.add.at(depth, place, 1)
    np.add.at(depth, place + sizes[phrase], -1)
    spans = np.flatnonzero(np.diff(np.append(0, np.cumsum(depth) > 0).astype(np.int8))).reshape(-1, 2)
    pairs = np.unique(np.stack([np.searchsorted(starts, place, "right") - 1, phrase]), axis=1)
    items: dict[int, set[str]] = {}
    for i, p in pairs.T.tolist():
        items.setdefault(i, set()).update(tests.items[tests.owners[p]:tests.owners[p + 1]])
    cuts = np.searchsorted(spans[:, 0], starts)
    return [(int(end - start), spans[a:b] - start, sorted(items.get(i, ())))
            for i, (start, end, a, b) in enumerate(zip(starts, ends, cuts, cuts[1:]))]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_test_phrases(docs: DataFrame, tests: DataFrame, words_per_phrase: int = 10, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add to ``docs`` what they share with the texts of ``tests``: ``n_words``, the
    merged ``spans`` (numbers of the first word and of the word after the last), and
    the ``items`` that the shared phrases belong to, as text.

    Words are runs of letters, digits and other non-ASCII characters, with A-Z lower-cased.
    A phrase is any ``words_per_phrase`` consecutive words of a test text, or all of a
    shorter one.  Null texts have no words, and a null item is not listed.  Columns of ``docs`` named like an
    added one are replaced.

    Test texts go to the tasks in blocks of about two megabytes (or one longer text),
    each of which searches all documents."""
    items = tests.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")) \
        .where("text IS NOT NULL").distinct()
    blocks = max(1, -(-data_size(items, "text")[1] // BYTES_PER_BLOCK))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = F.lit(None).cast(StructType.fromDDL(FOUND))
    for number in range(blocks):
        rows = items.where(block == number).collect()
        found = _search(test_phrases([(r["item"], r["text"]) for r in rows], words_per_phrase))(F.col(text_col), found)
    out = docs.withColumn("_found", found)
    return out.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "spans", "items")], "_found.*")


def _search(tests: Phrases):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = [f for part in by_size(as_bytes(texts), BYTES_PER_SHARD) for f in search_shard(part, tests)]
        out = []
        for (n_words, spans, items), before in zip(found, earlier.to_pylist()):
            spans = [tuple(s) for s in spans.tolist()]
            if before:
                spans = _merged(spans + [(s["start"], s["end"]) for s in before["spans"]])
                items = sorted({*items, *before["items"]})
            out.append({"n_words": n_words, "spans": [{"start": a, "end": b} for a, b in spans], "items": items})
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("items", pa.list_(pa.string()))]))

    return search


def without_spans(text: str, spans: str) -> Column:
    """The column ``text`` without the words in ``spans`` and what stands between them."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), spans.to_pylist()):
            if text and gone:
                data = text.encode()
                places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_PLAIN))]
                edges = [0] + [e for s in gone for e in (places[s["start"]][0], places[s["end"] - 1][1])] + [len(data)]
                text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            out.append(text)
        return pa.array(out, pa.string())

    return cut(text, spans)
