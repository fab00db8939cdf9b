"""Find word sequences that occur together far more often than their parts would by
chance, by counting phrases in burst tries.

A phrase can only be frequent if all its parts are.  So words are counted first, then
pairs of frequent words, then longer phrases made of frequent pairs.

Texts are dealt into chunks of some megabytes whose words become numbers.  Each chunk
counts its phrases in a trie: hash tables under a shallow trie of word numbers.  A table
that grows too large bursts into one for each next word; when memory runs short, the
largest subtrees are given away as sorted runs.  Runs are merged by partition, chosen by a phrase's
first two words, so a frequent first word is spread as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.session import materialize

BYTES_PER_CHUNK = 12 << 20
#: Phrases that a trie holds before it gives subtrees away.
PHRASES_HELD = 1_000_000
#: Phrases of one first word that share a hash table.
TABLE_SIZE = 4096

_BREAK = b"."
#: Lower-cases A-Z and turns the characters that end a piece of text into full stops.
_PIECES = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


class PhraseTrie:
    """Counts phrases: word numbers of four bytes each, two words or more."""

    def __init__(self):
        self.tables: dict[bytes, dict[bytes, int]] = {}
        self.burst: set[bytes] = set()
        self.held = 0

    def add(self, phrases: Iterator[bytes]) -> Iterator[list[tuple[bytes, int]]]:
        """Count phrases; gives the runs that had to leave."""
        tables, burst = self.tables, self.burst
        for phrase in phrases:
            prefix = phrase[:4]
            if prefix in burst:
                prefix = phrase[:8]
            table = tables.get(prefix)
            if table is None:
                table = tables[prefix] = {}
            seen = table.get(phrase, 0)
            table[phrase] = seen + 1
            if not seen:
                self.held += 1
                if len(table) > TABLE_SIZE and len(prefix) == 4:
                    self._burst(prefix)
                if self.held > PHRASES_HELD:
                    yield from self.spill(PHRASES_HELD // 2)

    def _burst(self, prefix: bytes) -> None:
        self.burst.add(prefix)
        for phrase, seen in self.tables.pop(prefix).items():
            self.tables.setdefault(phrase[:8], {})[phrase] = seen

    def spill(self, left: int = 0) -> Iterator[list[tuple[bytes, int]]]:
        """Sorted runs of the largest subtrees, until at most ``left`` phrases stay."""
        trees = defaultdict(list)
        for prefix in self.tables:
            trees[prefix[:4]].append(prefix)
        size = {first: sum(len(self.tables[p]) for p in prefixes) for first, prefixes in trees.items()}
        run = []
        for first in sorted(trees, key=size.get, reverse=True):
            if self.held <= left:
                break
            for prefix in trees[first]:
                run += self.tables.pop(prefix).items()
            self.burst.discard(first)
            self.held -= size[first]
        if run:
            yield sorted(run)


def _changes(values: np.ndarray) -> np.ndarray:
    """Which entries differ from the one before; the first does."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def _packed(array: np.ndarray) -> bytes:
    return pa.compress(array.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, "zstd"), kind)


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of (lang, text) rows: for each language the words that occur, how often,
    and the text as their numbers; 0 stands where a piece of text ends."""
    texts, held, chunks = defaultdict(list), 0, count()
    task = TaskContext.get().partitionId() << 32

    def chunk() -> pa.RecordBatch:
        number, rows = task + next(chunks), []
        for lang, parts in texts.items():
            words = _BREAK.join(parts).replace(_BREAK, b" %b " % _BREAK).split()
            numbers = defaultdict(count(1).__next__, {_BREAK: 0})
            codes = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
            rows.append({"chunk": number, "lang": lang, "size": len(codes), "codes": _packed(codes),
                         "words": [w.decode() for w in list(numbers)[1:]],
                         "counts": np.bincount(codes, minlength=len(numbers))[1:]})
        texts.clear()
        return pa.RecordBatch.from_pylist(rows, pa.schema([
            ("chunk", pa.int64()), ("lang", pa.string()), ("size", pa.int64()), ("codes", pa.binary()),
            ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))]))

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            text = text.as_py()
            if text:
                texts[lang].append(text.translate(_PIECES))
                held += len(text)
            if held >= BYTES_PER_CHUNK:
                yield chunk()
                held = 0
    if texts:
        yield chunk()


def number_frequent(words: pa.Table, least: int, parts: int) -> pa.Table:
    """The words of one partition that occur ``least`` times or more, with corpus-wide
    numbers, and a row for each chunk and language with those that it has."""
    totals = words.group_by(["lang", "word"], use_threads=False).aggregate([("counts", "sum")]) \
        .rename_columns(["lang", "word", "f"])
    totals = totals.filter(pc.greater_equal(totals["f"], least))
    part = words.column("part")[0].as_py()
    # The cast raises if a number needs more than the four bytes it has in a phrase.
    number = pa.array(np.arange(totals.num_rows) * parts + part + 1).cast(pa.uint32()).cast(pa.int64())
    totals = totals.append_column("number", number)
    held = words.join(totals, ["lang", "word"], join_type="inner", use_threads=False) \
        .group_by(["chunk", "lang"], use_threads=False).aggregate([("place", "list"), ("number", "list")]) \
        .rename_columns(["chunk", "lang", "places", "numbers"])
    columns = ["lang", "word", "f", "number", "chunk", "places", "numbers"]
    return pa.concat_tables([totals, held], promote_options="default").select(columns)


def _joined_chunk(chunk: pa.Table, known: pa.Table) -> pa.Table:
    """A chunk's text in corpus-wide numbers of frequent words; 0 stands for all others."""
    numbers = defaultdict(list)
    for row in known.to_pylist():
        numbers[row["lang"]].append((row["places"], row["numbers"]))
    texts = []
    for row in chunk.to_pylist():
        codes = _unpacked(row["codes"], row["size"], np.int32)
        lookup = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
        for places, found in numbers[row["lang"]]:
            lookup[places] = found
        texts += [lookup[codes], np.zeros(1, np.uint32)]
    text = np.concatenate(texts)
    alone = (np.append(0, text[:-1]) == 0) & (np.append(text[1:], 0) == 0)
    text = text[~alone]
    return pa.table({"chunk": chunk.column("chunk")[:1], "size": pa.array([len(text)], pa.int64()),
                     "codes": pa.array([_packed(text)], pa.binary())})


def _phrases(text: np.ndarray, usable: np.ndarray, words: int) -> Iterator[bytes]:
    """Phrases of so many words in which every pair is usable."""
    fit = usable[:len(text) - words + 1].copy()
    for i in range(1, words - 1):
        fit &= usable[i:len(fit) + i]
    data = text.astype(">u4").tobytes()
    return (data[4 * at:4 * (at + words)] for at in np.flatnonzero(fit).tolist())


def _runs(chunk: int, text: np.ndarray, usable: np.ndarray, lengths: range, parts: int) -> pa.Table:
    """Sorted runs of the phrases' counts, cut by partition."""
    trie, width, rows = PhraseTrie(), 4 * lengths[-1], []

    def store(run: list[tuple[bytes, int]]) -> None:
        phrases = np.array([p for p, _ in run], f"S{width}")
        counts = np.array([n for _, n in run], np.uint32)
        heads = phrases.view(">u4").reshape(len(run), -1)[:, :2].astype(np.uint64)
        mixed = (heads[:, 0] * np.uint64(0x9E3779B97F4A7C15) ^ heads[:, 1]) * np.uint64(0xD1342543DE82EF95)
        part = ((mixed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, phrases, counts = part[order], phrases[order], counts[order]
        cuts = np.append(np.flatnonzero(_changes(part)), len(part))
        rows.extend({"part": int(part[a]), "chunk": chunk, "size": int(b - a), "phrases": _packed(phrases[a:b]),
                     "counts": _packed(counts[a:b])} for a, b in zip(cuts, cuts[1:]))

    for words in lengths:
        if len(text) >= words:
            for run in trie.add(_phrases(text, usable, words)):
                store(run)
    for run in trie.spill():
        store(run)
    return pa.Table.from_pylist(rows, pa.schema([
        ("part", pa.int64()), ("chunk", pa.int64()), ("size", pa.int64()), ("phrases", pa.binary()),
        ("counts", pa.binary())]))


RUN = "part long, chunk long, size long, phrases binary, counts binary"
MERGED = "phrase binary, f long, chunk long, size long, phrases binary"


def merge_runs(runs: pa.Table, least: int, width: int, answer: bool) -> pa.Table:
    """Total counts of the phrases in one partition that occur ``least`` times or more;
    with ``answer`` also a row for each chunk with those that it has."""
    rows = runs.to_pylist()
    phrases = np.concatenate([_unpacked(r["phrases"], r["size"], f"S{width}") for r in rows])
    counts = np.concatenate([_unpacked(r["counts"], r["size"], np.uint32) for r in rows]).astype(np.int64)
    # The stable sort of byte strings merges runs that are already in order.
    order = np.argsort(phrases, kind="stable")
    starts = np.flatnonzero(_changes(phrases[order]))
    totals = np.add.reduceat(counts[order], starts)
    frequent = phrases[order][starts[totals >= least]]
    # An S column drops zero bytes at a phrase's end, and a word number may have some.
    whole = [p + b"\0" * (-len(p) % 4) for p in frequent.tolist()]
    out = [{"phrase": p, "f": int(f)} for p, f in zip(whole, totals[totals >= least])]
    if answer and out:
        kept = np.repeat(totals >= least, np.diff(np.append(starts, len(order))))
        chunk = np.repeat([r["chunk"] for r in rows], [r["size"] for r in rows])[order[kept]]
        held = phrases[order[kept]][np.argsort(chunk, kind="stable")]
        chunk = np.sort(chunk)
        cuts = np.append(np.flatnonzero(_changes(chunk)), len(chunk))
        out += [{"chunk": int(chunk[a]), "size": int(b - a), "phrases": _packed(held[a:b])}
                for a, b in zip(cuts, cuts[1:])]
    return pa.Table.from_pylist(out, pa.schema([
        ("phrase", pa.binary()), ("f", pa.int64()), ("chunk", pa.int64()), ("size", pa.int64()),
        ("phrases", pa.binary())]))


def _count_phrases(chunks: DataFrame, least: int, longest: int) -> DataFrame:
    """(phrase, f) of all phrases of 2 to ``longest`` words that occur ``least`` times or more."""
    parts = max(1, chunks.count())

    def pairs(chunk: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        text = _unpacked(row["codes"], row["size"], np.uint32)
        return _runs(row["chunk"], text, (text > 0) & (np.append(text[1:], 0) > 0), range(2, 3), parts)

    def longer(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        text = _unpacked(row["codes"], row["size"], np.uint32)
        known = [np.empty(0, np.uint64)] + [_unpacked(r["phrases"], r["size"], ">u8") for r in answers.to_pylist()]
        both = text.astype(np.uint64) << np.uint64(32) | np.append(text[1:], np.uint32(0))
        return _runs(row["chunk"], text, np.isin(both, np.concatenate(known)), range(3, longest + 1), parts)

    by_chunk = chunks.groupBy("chunk")
    found = materialize(by_chunk.applyInArrow(pairs, RUN).groupBy("part").applyInArrow(
        lambda runs: merge_runs(runs, least, 8, longest > 2), MERGED), "phrase-pairs")
    counted = found.where("phrase IS NOT NULL").select("phrase", "f")
    if longest > 2:
        answers = found.where("chunk IS NOT NULL").select(F.col("chunk").alias("in_chunk"), "size", "phrases")
        more = by_chunk.cogroup(answers.groupBy("in_chunk")).applyInArrow(longer, RUN)
        counted = counted.unionByName(more.groupBy("part").applyInArrow(
            lambda runs: merge_runs(runs, least, 4 * longest, False), MERGED).select("phrase", "f"))
    return counted


def find_collocations(docs: DataFrame, longest: int = 5, least: int = 100, best: int = 2000,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``best`` phrases of each language, of 2 to ``longest`` words.

    Texts are split into pieces at ``.,;:!?`` and line ends, and those into words at
    spaces and tabs, with A-Z lower-cased; null texts are empty, and a null language is ``und``.
    Of a phrase that occurs ``a`` times (``least`` or more), each cut into two parts that occur
    ``l`` and ``r`` times scores ``floor(1000 * a * n / (l * r))``, ``n`` being the number of
    words in the language; its lowest score counts.  A phrase that only occurs inside one longer phrase
    is left out.  Ties go to the phrase that occurs more often, then to the first in byte order.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    chunks = materialize(rows.mapInArrow(
        number_words, "chunk long, lang string, size long, codes binary, words array<string>, counts array<long>"),
        "phrase-chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    parts = max(1, chunks.count())
    words = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")) \
        .select("chunk", "lang", (F.col("place") + 1).alias("place"), F.col("w.words").alias("word"), "w.counts") \
        .withColumn("part", F.pmod(F.xxhash64("lang", "word"), F.lit(parts)))
    numbers = materialize(words.groupBy("part").applyInArrow(
        lambda rows: number_frequent(rows, least, parts),
        "lang string, word string, f long, number long, chunk long, places array<int>, numbers array<long>"), "phrase-words")
    frequent = numbers.where("word IS NOT NULL").select(
        "lang", "word", "f", F.unhex(F.lpad(F.hex("number"), 8, "0")).alias("phrase"))
    known = numbers.where("chunk IS NOT NULL").select(F.col("chunk").alias("in_chunk"), "lang", "places", "numbers")
    numbered = materialize(chunks.select("chunk", "lang", "size", "codes").groupBy("chunk")
                           .cogroup(known.groupBy("in_chunk"))
                           .applyInArrow(_joined_chunk, "chunk long, size long, codes binary"), "phrase-texts")
    phrases = materialize(_count_phrases(numbered, least, longest), "phrases")

    size = F.octet_length("phrase")
    counts = frequent.select("phrase", "f").unionByName(phrases)
    inside = phrases.where(size > 8).select(F.explode(F.array(
        F.expr("substring(phrase, 1, octet_length(phrase) - 4)"), F.expr("substring(phrase, 5)"))).alias("phrase"), "f")
    kept = phrases.join(inside, ["phrase", "f"], "left_anti")
    named = (kept.select("phrase", F.explode(F.sequence(F.lit(1), size, F.lit(4))).alias("at"))
             .withColumn("word_key", F.expr("substring(phrase, at, 4)"))
             .join(frequent.select(F.col("phrase").alias("word_key"), "word", "lang"), "word_key")
             .groupBy("phrase").agg(F.first("lang").alias("lang"),
                                    F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("text")))
    cuts = (kept.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(4), size - 4, F.lit(4))).alias("cut"))
            .withColumn("left", F.expr("substring(phrase, 1, cut)")).withColumn("right", F.expr("substring(phrase, cut + 1)")))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    scored = (cuts.join(counts.select(F.col("phrase").alias("left"), F.col("f").alias("l")), "left")
              .join(counts.select(F.col("phrase").alias("right"), F.col("f").alias("r")), "right")
              .join(named, "phrase").join(totals, "lang")
              .withColumn("a1000", F.col("a") * 1000)
              .withColumn("above", exact("a1000", "n")).withColumn("below", exact("l", "r"))
              .groupBy("phrase", "lang", "text", "a", "n")
              .agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("s")))
    order = Window.partitionBy("lang").orderBy(F.desc("s.score"), F.desc("a"), "text")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "s.l", "s.r", "n", "s.score"))
