"""Adaptive arithmetic coding of token ids.

A block is cut into lanes of consecutive ids that are coded side by side, one
id of every lane per step, all from one model that learns after each step.
Three predictions are mixed: the id that last followed the two ids before
(order 2), the one that last followed the id before (order 1), and how often
each id occurred (order 0).  How far to trust them is learned from their hits
so far, separately for each pair of confidences.

Blocks share nothing: each starts with an untrained model and carries its
sizes and a checksum, so it can be read, or found damaged, on its own.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"idr1"
HEADER = struct.Struct("<4sIIII")  # magic, ids, lanes, alphabet, crc32 of the ids
MOST_LANES = 8192
IDS_PER_LANE = 256
PAIRS = 1 << 18
CONFIDENT = 7
#: Steps between updates of the order-0 counts, which touch the whole alphabet.
RECOUNT = 8
ONE, WORD = np.uint64(1), np.uint64(16)
TIGHT = np.uint64(1 << 32)
#: The next confidence after a miss (first row) and after a hit.
NEXT_TRUST = np.array([[t >> 1 for t in range(CONFIDENT + 1)],
                       [min(t + 1, CONFIDENT) for t in range(CONFIDENT + 1)]], np.int8).ravel()


class Predictor:
    """Order-0 to order-2 predictions shared by all lanes of a block."""

    def __init__(self, lanes: int, alphabet: int):
        self.seen = np.ones(alphabet, np.int64)
        self.below = np.arange(alphabet + 1)
        self.recent: list[np.ndarray] = []
        self.next1, self.trust1 = np.zeros(alphabet, np.int32), np.zeros(alphabet, np.int8)
        self.next2, self.trust2 = np.zeros(PAIRS, np.int32), np.zeros(PAIRS, np.int8)
        self.hits = np.ones(((CONFIDENT + 1) ** 2 * 2, 3), np.int64)
        self.sum_up()
        self.last = np.zeros(lanes, np.int64)
        self.pair = np.zeros(lanes, np.int64)

    def sum_up(self) -> None:
        """For each case, where the shares of its outcomes begin, and their total."""
        ends = np.cumsum(self.hits, axis=1).astype(np.uint64)
        self.starts, self.widths = (ends - self.hits.astype(np.uint64)).ravel(), self.hits.astype(np.uint64).ravel()
        self.first, self.second, self.totals = np.ascontiguousarray(ends.T)

    def look(self) -> None:
        self.two, self.one = self.next2.take(self.pair), self.next1.take(self.last)
        self.sure2, self.sure1 = self.trust2.take(self.pair), self.trust1.take(self.last)
        self.case = (self.sure2 * np.int8(CONFIDENT + 1) + self.sure1).astype(np.int64)
        self.case += self.case
        self.case += self.two == self.one
        self.total = self.totals.take(self.case)

    def share(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and width of each lane's outcome, and the total."""
        self.cell = self.case * 3 + outcome
        return self.starts.take(self.cell), self.widths.take(self.cell), self.total

    def place(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.uint64]:
        """The same for ids that no prediction met, by how often each occurred."""
        return (self.below.take(ids).astype(np.uint64), self.seen.take(ids).astype(np.uint64),
                np.uint64(self.below[-1]))

    def learn(self, ids: np.ndarray) -> None:
        self.hits += 24 * np.bincount(self.cell, minlength=self.hits.size).reshape(-1, 3)
        self.sum_up()
        self.recent.append(ids)
        if len(self.recent) == RECOUNT:
            self.seen += 8 * np.bincount(np.concatenate(self.recent), minlength=len(self.seen))
            self.below = np.append(0, np.cumsum(self.seen))
            if self.below[-1] < 1 << 31:
                self.below = self.below.astype(np.int32)  # half the size is searched faster
            self.recent = []
        for guess, sure, following, trust, at in (
                (self.two, self.sure2, self.next2, self.trust2, self.pair),
                (self.one, self.sure1, self.next1, self.trust1, self.last)):
            hit = guess == ids
            trust[at] = NEXT_TRUST.take(hit * np.int8(CONFIDENT + 1) + sure)
            weak = np.flatnonzero(~hit & (sure < 2))
            following[at[weak]] = ids[weak]
        self.pair = (self.last * 40503 + ids * 10007) & (PAIRS - 1)
        self.last = ids


class Intervals:
    """The nested intervals of all lanes: carryless range coding in 64 bits."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, ~np.uint64(0))

    def narrow(self, start, width, total, at=slice(None)) -> None:
        unit = self.range[at] // total
        self.low[at] += unit * start
        self.range[at] = unit * width

    def settled(self):
        """Lanes whose top 16 bits are final, again and again; shifts them out."""
        lanes, low, span = None, self.low, self.range
        while True:
            same = (low ^ (low + span)) < np.uint64(1 << 48)
            go = np.flatnonzero(same | (span < TIGHT))
            if not len(go):
                return
            lanes = go if lanes is None else lanes[go]
            low, span, same = low[go], span[go], same[go]
            if not same.all():
                span = np.where(same, span, (~low + ONE) & (TIGHT - ONE))
            yield lanes, low >> np.uint64(48)
            low, span = low << WORD, span << WORD
            self.low[lanes], self.range[lanes] = low, span


def encode_block(ids: np.ndarray, alphabet: int) -> bytes:
    """One block; ids must be below ``alphabet``."""
    ids = ids.astype(np.int64)
    lanes = min(MOST_LANES, -(-len(ids) // IDS_PER_LANE))
    head = HEADER.pack(MAGIC, len(ids), lanes, alphabet, zlib.crc32(ids.astype("<u4").tobytes()))
    if not len(ids):
        return head
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, coder = Predictor(lanes, alphabet), Intervals(lanes)
    owners, words = [], []

    def put():
        for who, top in coder.settled():
            owners.append(who)
            words.append(top)

    for now in grid:
        model.look()
        wrong = now != model.two
        outcome = wrong + (wrong & (now != model.one)).astype(np.int8)
        coder.narrow(*model.share(outcome))
        put()
        rest = np.flatnonzero(outcome == 2)
        if len(rest):
            found = now[rest]
            coder.narrow(*model.place(found), rest)
            put()
        model.learn(now)
    for shift in (48, 32, 16, 0):
        owners.append(np.arange(lanes))
        words.append(coder.low >> np.uint64(shift) & np.uint64(0xFFFF))
    owner = np.concatenate(owners).astype(np.uint16)  # few bits sort fast
    data = np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u2")
    return head + np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + data.tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """The ids of one block; raises ValueError if it is damaged."""
    if len(data) < HEADER.size or data[:4] != MAGIC:
        raise ValueError("not an id block")
    _, count, lanes, alphabet, checksum = HEADER.unpack_from(data)
    if not count:
        return np.empty(0, np.uint32)
    if len(data) < HEADER.size + 4 * lanes:
        raise ValueError("id block is cut short")
    sizes = np.frombuffer(data, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.frombuffer(data, "<u2", offset=HEADER.size + 4 * lanes).astype(np.uint64)
    if sizes.sum() != len(words) or sizes.min() < 4:
        raise ValueError("id block is cut short")
    at = np.cumsum(sizes) - sizes
    words = np.append(words, np.zeros(4, np.uint64))
    code = np.zeros(lanes, np.uint64)
    for i in range(4):
        code = code << WORD | words[at + i]
    at += 4
    steps = -(-count // lanes)
    grid = np.empty((steps, lanes), np.int64)
    model, coder = Predictor(lanes, alphabet), Intervals(lanes)

    def take():
        for who, _ in coder.settled():
            code[who] = code[who] << WORD | words[np.minimum(at[who], len(words) - 1)]
            at[who] += 1

    def value(total, who=slice(None)):
        return np.minimum((code[who] - coder.low[who]) // (coder.range[who] // total), total - ONE)

    for step in range(steps):
        model.look()
        found = value(model.total)
        outcome = (found >= model.first.take(model.case)) + (found >= model.second.take(model.case)).astype(np.int8)
        coder.narrow(*model.share(outcome))
        take()
        now = np.where(outcome == 0, model.two, model.one)
        rest = np.flatnonzero(outcome == 2)
        if len(rest):
            places = value(np.uint64(model.below[-1]), rest).astype(model.below.dtype)
            order, found = np.argsort(places), np.empty(len(rest), np.int64)  # neighbours are searched faster
            found[order] = np.searchsorted(model.below, places[order], "right") - 1
            coder.narrow(*model.place(found), rest)
            take()
            now[rest] = found
        grid[step] = now
        model.learn(now)
    ids = np.ascontiguousarray(grid.T).reshape(-1)[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("id block fails its checksum")
    return ids
