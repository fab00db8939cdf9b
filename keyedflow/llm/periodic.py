"""Find stretches of a text that repeat themselves, by seeds and extension.

A run of period q shares with itself, moved on by q words, a stretch of at least
three periods.  Periods are taken in classes, each with the shortest such stretch that
all its periods guarantee, k words.  Every k-gram of the text is indexed, and each
two neighbouring occurrences of one are a seed if their distance, the lag, lies in the
class.  Neighbours are enough: k is at least one and a half periods, so a third
occurrence in between would give the run a smaller period.  For the same
reason a seed's lag is the smallest period of its run, and the first word of a run
starts a seed.

Seeds are extended word by word.  A table of the furthest place covered for each lag
skips those inside a run already found.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedflow.llm.common import as_bytes, by_size

BYTES_AT_ONCE = 4 << 20


def numbered(texts: list[list[bytes]]) -> np.ndarray:
    """One number for each word; equal words of one text, and no others, share theirs."""
    numbers = defaultdict(count().__next__)
    out = []
    for words in texts:
        out.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        numbers.clear()
    return np.concatenate(out) if out else np.empty(0, np.int64)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``keys`` that occur more than once, equal keys together and in
    ascending order, and whether each has the same key as the one before."""
    order = np.argsort(keys, kind="stable")
    same = np.append(False, keys[order[1:]] == keys[order[:-1]])[:len(keys)]
    kept = same | np.append(same[1:], False)[:len(keys)]
    return order[kept], same[kept]


def seeds(words: np.ndarray, least: int, times: int):
    """(places, lags) of the seeds of each class of periods."""
    # A name stands for the words from a place on, as many as ``width``; places whose
    # words occur only once in the text drop out.
    places, width = np.arange(len(words)), 1
    names = words
    first = 1
    while len(places):
        overlap = lambda q: max(least, times * q) - q
        after = first + 1
        grams = overlap(first)
        while 3 * after <= 2 * min(grams, overlap(after)):
            grams = min(grams, overlap(after))
            after += 1
        while 2 * width <= grams and len(places):
            places, names = _joined(places, names, width, width)
            width *= 2
        at, same = repeated_grams(places, names, grams - width)
        lags = np.diff(at, prepend=0)
        good = np.flatnonzero(same & (lags >= first) & (lags < after))
        yield at[good] - lags[good], lags[good]
        first = after


def _pairs(places: np.ndarray, names: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that have a name, as has the place ``distance`` further on, and both names in one."""
    other = np.searchsorted(places, places + distance)
    found = np.flatnonzero(places[np.minimum(other, len(places) - 1)] == places + distance)
    return places[found], names[found] << 32 | names[other[found]]


def _joined(places: np.ndarray, names: np.ndarray, distance: int, width: int):
    """Names of the words from each place on, ``distance`` more than before."""
    places, keys = _pairs(places, names, distance)
    order, same = repeated(keys)
    names = np.cumsum(~same)
    back = np.argsort(places[order], kind="stable")
    return places[order][back], names[back]


def repeated_grams(places: np.ndarray, names: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    if not len(places):
        return places, np.empty(0, bool)
    places, keys = _pairs(places, names, distance)
    order, same = repeated(keys)
    return places[order], same


def extended(words: np.ndarray, start: int, lag: int) -> int:
    """The first place from which the words differ from those ``lag`` further on."""
    step = 64
    while True:
        ahead = words[start + lag:start + lag + step]
        apart = words[start:start + len(ahead)] != ahead
        if apart.any():
            return start + int(apart.argmax())
        if len(ahead) < step:
            return start + len(ahead)
        start, step = start + step, step * 2


def runs(words: np.ndarray, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start and period."""
    found = []
    covered: dict[int, int] = {}
    for places, lags in seeds(words, least, times):
        order = np.argsort(places, kind="stable")
        for start, lag in zip(places[order].tolist(), lags[order].tolist()):
            if start >= covered.get(lag, 0):
                covered[lag] = end = extended(words, start, lag)
                if end + lag - start >= max(least, times * lag):
                    found.append((start, end + lag - start, lag))
    return sorted(found, key=lambda r: (r[0], r[2]))


def find_runs(text: Column | str, least: int = 6, times: int = 4) -> Column:
    """A struct for each text: its ``runs`` (``start``, ``length`` and ``period`` in words, by
    start and period), and ``collapsed``, the words joined by spaces, of which each
    run keeps only its first period.

    A run is a stretch of words in which words one period apart are equal.  It is at least
    ``least`` words and ``times`` periods long (3 or more); its period is its smallest,
    and it is as long as it can be.  Words are split at ASCII white space.
    Null and empty texts have no runs, and an empty ``collapsed``."""
    if times < 3:
        raise ValueError("runs must be at least three periods long")

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for part in by_size(as_bytes(texts), BYTES_AT_ONCE):
            split = [t.split() for t in part]
            starts = np.cumsum([0] + [len(w) for w in split])
            found = runs(numbered(split), least, times)
            cuts = np.searchsorted(np.array([r[0] for r in found], np.int64), starts)
            for words, start, a, b in zip(split, starts.tolist(), cuts, cuts[1:]):
                mine = [(s - start, length, period) for s, length, period in found[a:b]]
                if mine:
                    kept = np.ones(len(words), bool)
                    for s, length, period in mine:
                        kept[s + period:s + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                out.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in mine],
                            "collapsed": b" ".join(words).decode()})
        return pa.array(out, pa.struct([
            ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
            ("collapsed", pa.string())]))

    return find(text)
