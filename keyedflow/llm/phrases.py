"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the sequence of phrase names into larger
phrases, and so on.  Where a phrase starts is decided by deterministic coin
tossing: each symbol gets a label from the lowest bit in which it differs from
its left neighbour, twice more from the labels themselves, and phrases start at
local maxima of the last labels.  The decision sees a few neighbours only, so
equal substrings are parsed alike except near their ends, wherever they stand.

A phrase's name is a hash of its content.  A fingerprint keeps, for each of a
fixed number of bins, the smallest name that falls into it, over the phrases
of all levels from the second up.
"""

from __future__ import annotations

import numpy as np

BINS = 64
EMPTY = 0xFFFFFFFF
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _starts(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where a symbol differs from the one before it, or a text begins."""
    return np.append(0, np.flatnonzero((symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])) + 1)


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit position in which a symbol differs from the one
    before it, plus its own bit there; neighbours stay different."""
    before = np.concatenate((symbols[:1], symbols[:-1]))
    before[first] = ~symbols[first]
    apart = symbols ^ before
    lowest = np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
    return lowest * np.uint64(2) + (symbols >> lowest & np.uint64(1))


def next_level(symbols: np.ndarray, owner: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and owners of the phrases of one level; a run of one symbol is
    first named as a whole, since coin tossing needs neighbours that differ."""
    starts = _starts(symbols, owner)
    runs = np.diff(np.append(starts, len(symbols))).astype(np.uint64)
    symbols, owner = symbols[starts], owner[starts]
    symbols = np.where(runs > 1, _mixed(symbols ^ _mixed(runs)), symbols)
    first = np.append(True, owner[1:] != owner[:-1])
    labels = _toss(_toss(_toss(symbols, first), first), first).astype(np.int8)
    before, after = np.append(-1, labels[:-1]), np.append(labels[1:], -1)
    after[np.append(first[1:], True)] = -1  # other texts have no say
    starts = np.flatnonzero(first | (labels > before) & (labels >= after))
    sizes = np.diff(np.append(starts, len(symbols)))
    place = (np.arange(len(symbols)) - np.repeat(starts, sizes)).astype(np.uint64)
    parts = _mixed(symbols + place * np.uint64(0xD6E8FEB86659FD93))
    return _mixed(np.add.reduceat(parts, starts) + np.uint64(level)), owner[starts]


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of ``BINS`` values for each text: the smallest in each bin, or
    ``EMPTY``.  A text's top phrase always counts, so only an empty text has
    no phrase."""
    out = np.full(len(texts) * BINS, EMPTY, np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    symbols = _mixed(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1))
    level = 0
    while len(symbols):
        symbols, owner = next_level(symbols, owner, level)
        size = np.bincount(owner, minlength=len(texts))
        done = size[owner] == 1
        counts = slice(None) if level else done
        names = symbols[counts]
        values = np.minimum((names >> np.uint64(6)) & np.uint64(EMPTY), np.uint64(EMPTY - 1))
        np.minimum.at(out, owner[counts] * BINS + (names & np.uint64(BINS - 1)).astype(np.int64),
                      values.astype(np.uint32))
        symbols, owner = symbols[~done], owner[~done]
        level += 1
    return out.reshape(len(texts), BINS)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are alike."""
    used = (a != EMPTY) | (b != EMPTY)
    return float((a == b)[used].mean()) if used.any() else 1.0


def as_text(print_: np.ndarray) -> str:
    return print_.astype(">u4").tobytes().hex()
