"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent n-grams of one to three letters by
rank.  A document gets the language whose profile its own ranking is least
out of place against.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PROFILE_SIZE = 400
#: Text whose n-grams are counted at once, which bounds a task's memory.
CHARS_AT_ONCE = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes (ascending) and counts of all n-grams of one to three letters.

    Case is folded and everything but letters counts as one space; a code
    holds 21 bits for each of up to three characters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, 32).astype(np.uint64)
    points = np.concatenate(([np.uint64(32)], points, np.full(1, 32, np.uint64)))
    points = points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))]
    if len(points) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    points = np.append(points, np.zeros(2, np.uint64))
    grams = np.sort(points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:])
    codes, counts = [], []
    for n in (3, 2, 1):
        part = grams >> np.uint64(21 * (3 - n))
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        code = part[starts]
        whole = code & np.uint64(0x1FFFFF) != 0
        if n == 1:
            whole &= code != 32
        codes.append((code << np.uint64(21 * (3 - n)))[whole])
        counts.append(np.diff(np.append(starts, len(part)))[whole])
    codes, counts = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(codes)
    return codes[order], counts[order]


def ranking(codes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` most frequent codes and their ranks; ties share the middle
    rank, which keeps short texts from being ordered by chance."""
    order = np.argsort(-counts, kind="stable")[:size]
    falling = -counts[order]
    ranks = (np.searchsorted(falling, falling, "left")
             + np.searchsorted(falling, falling, "right") - 1) / 2
    return codes[order], ranks


class Profiles:
    """Rank profiles of all languages in one table."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.size = size
        self.names = sorted(profiles)
        self.codes = np.unique(np.array([c for p in profiles.values() for c in p], np.uint64))
        self.ranks = np.full((len(self.codes) + 1, len(self.names)), np.nan)
        for i, name in enumerate(self.names):
            at = np.searchsorted(self.codes, np.array(profiles[name], np.uint64))
            self.ranks[at, i] = np.arange(len(at))

    def predict(self, text: str) -> tuple[str, float]:
        codes, counts = ngram_counts(text)
        if not len(codes) or not self.names:
            return UNKNOWN, 0.0
        codes, ranks = ranking(codes, counts, self.size)
        at = np.searchsorted(self.codes, codes)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != codes] = len(self.codes)
        moved = np.abs(self.ranks[at] - ranks[:, None])
        distance = np.where(np.isnan(moved), self.size, np.minimum(moved, self.size)).mean(axis=0)
        best = int(np.argmin(distance))
        return self.names[best], float(1 - distance[best] / self.size)


def _joined(langs: list[str], texts: list[str]):
    """Texts of one language joined until they are long enough to count at once."""
    waiting: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    for lang, text in zip(langs, texts):
        waiting.setdefault(lang, []).append(text)
        size[lang] = size.get(lang, 0) + len(text)
        if size[lang] >= CHARS_AT_ONCE:
            yield lang, " ".join(waiting.pop(lang))
            size[lang] = 0
    for lang, rest in waiting.items():
        yield lang, " ".join(rest)


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE, text_col: str = "text",
                   lang_col: str = "lang") -> Profiles:
    """Count n-grams over all rows that have a text and a language; only the
    ranked profiles, ``size`` codes for each language, reach the driver."""
    rows = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
            .filter("text IS NOT NULL AND lang IS NOT NULL"))

    def run(batches):
        for batch in batches:
            for lang, text in _joined(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                codes, counts = ngram_counts(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)),
                     pa.array(counts.astype(np.int64))], ["lang", "code", "n"])

    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = (rows.mapInArrow(run, "lang string, code long, n long")
           .groupBy("lang", "code").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= size))
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["code"])
    return Profiles(profiles, size)


def identify_language(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``lang_score`` added.

    The score is one less the mean displacement over the profile size, from 0
    to 1.  A text that is null or has no letter, or any text when nothing was
    learned, gets language ``und`` and score 0.  Columns of these two names
    are replaced."""
    pair = "lang string, score double"

    @F.arrow_udf(f"struct<{pair.replace('lang ', 'lang:').replace('score ', 'score:')}>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [profiles.predict(t or "") for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())],
                                          ["lang", "score"])

    seen = docs.withColumn("lang_pred", predict(text_col))
    return seen.withColumns({"lang_pred": F.col("lang_pred.lang"),
                             "lang_score": F.col("lang_pred.score")})
