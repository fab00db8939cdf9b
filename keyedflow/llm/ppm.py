"""Language-model scores by prediction by partial matching.

The model is a trie of byte contexts of up to ``ORDER`` bytes with the counts of
the bytes that followed.  A byte is predicted from the longest context seen; if
it never followed there, the model escapes to the next shorter one, leaving out
the bytes already ruled out.  Each distinct byte that followed gives half a count
to the escape (method D).  Shorter contexts count in how many next longer ones a
byte was seen, since they only speak for what is new to those.

The trie is as large as the corpus makes it and never lies in one place: it is
split by the last two context bytes, whose subtrees hold all longer contexts.
A chunk of documents asks for the distinct byte sequences it contains.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.chunks import store_chunks
from keyedflow.llm.common import as_bytes, folded_words
from keyedflow.session import materialize

ORDER = 5
#: Ends a text; white space other than a space never occurs in the stream.
END = b"\n"
#: Taken off each count and left for escapes.
LEFT = 0.5
GRAMS_AT_ONCE = 1 << 20


def token_stream(words: list[bytes]) -> bytes:
    """What the model predicts: each word with a space after it, then the end."""
    return b" ".join([*words, END])


def grams(stream: bytes, order: int = ORDER) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, packed into one integer;
    before a text stand the ends of others."""
    codes = np.frombuffer(END * order + stream, np.uint8).astype(np.int64)
    out = codes[order:].copy()
    for back in range(1, order + 1):
        out |= codes[order - back:len(codes) - back] << (8 * back)
    return out


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def log_probabilities(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray,
                      order: int = ORDER) -> np.ndarray:
    """log10 of each byte's probability after its context.

    ``keys`` are distinct grams and ``counts`` how often each was learned; they
    must hold all grams that share the last two context bytes with any of them.
    ``pairs[a, b]`` counts the bytes seen before byte a followed by b in the
    whole corpus."""
    singles = (pairs > 0).sum(axis=0)
    per_level = []
    lower = None
    for j in range(order, -1, -1):
        mask = (1 << (8 * (j + 1))) - 1
        short, back = np.unique(keys & mask, return_inverse=True)
        if j == order:
            count = np.bincount(back, counts, len(short))
        elif j > 1:
            count = np.bincount(np.searchsorted(short, lower[0] & mask), lower[1] > 0, len(short))
        else:
            count = (pairs[short >> 8, short & 255] if j else singles[short]).astype(np.float64)
        if lower is not None:  # what this level says about the bytes that the longer one saw
            above_short, above_count, above = lower
            at = np.searchsorted(short, above_short & mask)
            seen = above_count > 0
            if j + 1 > 1:
                context, to = np.unique(above_short >> 8, return_inverse=True)
                above["ruled"] = np.bincount(to, np.where(seen, count[at], 0), len(context))[to][above["back"]]
            else:
                above["ruled"] = (np.where(pairs > 0, singles, 0).sum(axis=1).astype(np.float64)
                                  [above_short >> 8][above["back"]])
        if j > 1:
            context, to = np.unique(short >> 8, return_inverse=True)
            total = np.bincount(to, count, len(context))[to]
            kinds = np.bincount(to, count > 0, len(context))[to]
        elif j == 1:
            total = pairs.sum(axis=1).astype(np.float64)[short >> 8]
            kinds = (pairs > 0).sum(axis=1).astype(np.float64)[short >> 8]
        else:
            total = np.full(len(short), float(singles.sum()))
            kinds = np.full(len(short), float((singles > 0).sum()))
        level = {"back": back, "count": count[back], "total": total[back], "kinds": kinds[back]}
        per_level.append(level)
        lower = (short, count, level)
    out = np.zeros(len(keys))
    open_ = np.ones(len(keys), bool)
    ruled, gone = np.zeros(len(keys)), np.zeros(len(keys))
    with np.errstate(divide="ignore", invalid="ignore"):
        for level in per_level:
            total, kinds = level["total"] - ruled, level["kinds"] - gone
            hit = open_ & (level["count"] > 0)
            escape = open_ & ~hit & (total > 0)
            out += np.where(hit, np.log10((level["count"] - LEFT) / total), 0)
            out += np.where(escape, np.log10(LEFT * kinds / total), 0)
            open_ &= ~hit
            known = level["total"] > 0
            ruled = np.where(known, level.get("ruled", 0), 0)
            gone = np.where(known, level["kinds"], 0)
        return out - np.where(open_, np.log10(np.maximum(256 - gone, 1)), 0)


class Lookup:
    """Values by key in a table of twice the size; keys whose slot is taken are
    searched for in order.  Every key asked for must be known."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(8, 2 * len(keys)).bit_length())
        slots = self._slots(keys)
        size = 1 << (64 - int(self.shift))
        self.keys, self.values = np.full(size, -1, np.int64), np.zeros(size)
        self.keys[slots] = keys
        own = self.keys[slots] == keys
        self.values[slots[own]] = values[own]
        order = np.argsort(keys[~own])
        self.rest, self.rest_values = keys[~own][order], values[~own][order]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        out = self.values[slots]
        other = np.flatnonzero(self.keys[slots] != keys)
        if len(other):
            out[other] = self.rest_values[np.searchsorted(self.rest, keys[other])]
        return out


def _word_keys(words) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64).view(np.int64)


def score_texts(docs: DataFrame, learn_from: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every row by a model learned from those that meet the SQL condition
    ``learn_from`` (on the columns of ``docs``).

    Returns ``doc_id``, ``learned`` (whether the row was learned from),
    ``n_tokens`` (words, A-Z lower-cased, and one end), ``n_known`` (tokens that
    were learned), ``train_tokens``, ``score`` (log10 probability of the text by
    the model) and ``base_score`` (by counts of single tokens, each plus one).

    A null text counts as empty and has only its end.  If nothing is learned,
    all bytes are equally likely.  Words are told apart by 64-bit hashes.
    """
    stored = store_chunks(docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        F.coalesce(F.expr(learn_from), F.lit(False)).alias("learned")))

    def collect(table: pa.Table) -> pa.Table:
        words: Counter[bytes] = Counter()
        others: set[bytes] = set()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        waiting: dict[bool, list[np.ndarray]] = {True: [], False: []}
        held = {True: 0, False: 0}

        def flush(learned):
            keys, counts = np.unique(np.concatenate(waiting[learned]), return_counts=True)
            found.append((keys, counts if learned else np.zeros(len(keys), np.int64)))
            waiting[learned], held[learned] = [], 0

        for batch in table.to_batches():
            for text, learned in zip(as_bytes(batch.column("text")), batch.column("learned").to_pylist()):
                tokens = folded_words(text)
                part = grams(token_stream(tokens))
                tokens.append(END)
                words.update(tokens) if learned else others.update(tokens)
                waiting[learned].append(part)
                held[learned] += len(part)
                if held[learned] >= GRAMS_AT_ONCE:
                    flush(learned)
        for learned in (True, False):
            if waiting[learned]:
                flush(learned)
        names = list(words) + [w for w in others if w not in words]
        keys, counts = sum_by_key(*(np.concatenate(x) for x in zip(*found)))
        seen = np.array([words[w] for w in names], np.int64)
        size = len(names) + len(keys)
        return pa.table({
            "chunk": pa.array(np.full(size, table.column("chunk")[0].as_py(), np.int32)),
            "word": pa.array(np.arange(size) < len(names)),
            "key": pa.array(np.concatenate([_word_keys(names), keys])),
            "n": pa.array(np.concatenate([seen, counts]).astype(np.int64))})

    facts = materialize(stored.groupBy("chunk").applyInArrow(
        collect, "chunk int, word boolean, key long, n long"), "ppm-facts")

    same = Window.partitionBy("key")
    words = materialize(
        facts.filter("word").withColumn("total", F.sum("n").over(same))
        .select("chunk", "key", "total", (F.min("chunk").over(same) == F.col("chunk")).alias("once")),
        "ppm-words")
    tokens, kinds = words.filter("once").agg(
        F.coalesce(F.sum("total"), F.lit(0)), F.count(F.when(F.col("total") > 0, 1))).first()

    pairs = np.zeros((256, 256), np.int64)
    sequences = facts.filter("NOT word").select("chunk", "key", "n")
    triples = (sequences.filter("n > 0").select(F.col("key").bitwiseAND(0xFFFFFF).alias("key")).distinct())
    for row in (triples.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair"))
                .agg(F.count(F.lit(1)).alias("n")).collect()):  # 65,536 rows at most
        pairs[row["pair"] >> 8, row["pair"] & 255] = row["n"]

    def price(batches):
        parts = [[batch.column(c).to_numpy() for c in ("chunk", "key", "n")] for batch in batches]
        if parts:
            chunk, key, n = (np.concatenate(x) for x in zip(*parts))
            keys, counts = sum_by_key(key, n)
            worth = log_probabilities(keys, counts, pairs)[np.searchsorted(keys, key)]
            for at in range(0, len(key), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunk[part]), pa.array(key[part]), pa.array(worth[part])],
                    ["chunk", "key", "worth"])

    priced = (sequences.repartition(F.shiftright("key", 8).bitwiseAND(0xFFFF))
              .mapInArrow(price, "chunk int, key long, worth double"))
    answers = (words.select("chunk", F.lit(True).alias("word"), "key", F.col("total").cast("double").alias("worth"))
               .unionByName(priced.withColumn("word", F.lit(False))))
    per_token = np.log10(tokens + kinds + 1)

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        is_word = known.column("word").to_numpy()
        key, worth = known.column("key").to_numpy(), known.column("worth").to_numpy()
        total = Lookup(key[is_word], worth[is_word])
        log = Lookup(key[~is_word], worth[~is_word])
        counts: dict[bytes, float] = {}
        out = []
        for batch in table.to_batches():
            for text in as_bytes(batch.column("text")):
                words_ = folded_words(text)
                score_ = log(grams(token_stream(words_))).sum()
                words_.append(END)
                new = [w for w in set(words_) if w not in counts]
                counts.update(zip(new, total(_word_keys(new)).tolist()))
                seen = np.fromiter(map(counts.__getitem__, words_), np.float64, len(words_))
                out.append((len(words_), int((seen > 0).sum()), float(score_),
                            float(np.log10(seen + 1).sum() - len(words_) * per_token)))
        columns = list(zip(*out)) or [[]] * 4
        return pa.table({"doc_id": table.column("doc_id"), "learned": table.column("learned"),
                         "n_tokens": pa.array(columns[0], pa.int64()),
                         "n_known": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64()),
                         "base_score": pa.array(columns[3], pa.float64())})

    kind = stored.schema["doc_id"].dataType.simpleString()
    return (stored.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
                score, f"doc_id {kind}, learned boolean, n_tokens long, n_known long, "
                       "score double, base_score double")
            .withColumn("train_tokens", F.lit(tokens).cast("long")))
