"""Remove passages that earlier documents already hold, with an index family of
suffix arrays.

A suffix array over every byte would be several times the corpus, so only places
that may repeat get into the arrays.  In each window of ``length`` bytes, the
``ANCHOR``-byte string with the smallest hash is the window's anchor.  Equal
windows have their anchor at the same place.  Windows in a row that share an
anchor form a stretch; most repeats are whole stretches.

A first exchange sends hashes of stretches, and of each anchor with the bytes on
its left and on its right that make up half a window's rest.  It leaves out what
occurs once: a window that repeats has one of these two strings in it.  A stretch
that occurs as a whole in several chunks is one suffix.  Where different stretches
share such a string, the windows around it are one suffix each, but only in the
first chunk that has the stretch.

A second exchange sends the bytes of these suffixes, sorted, once per chunk of
documents.  Each part of the index gets them in order of chunks.  A chunk's array
is merge-scanned against the levels built so far by common prefix length, becomes
a level itself, and levels of equal size merge.  No passage gathers its copies in
one place.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.chunks import store_chunks
from keyedflow.llm.common import as_bytes
from keyedflow.session import materialize

ANCHOR = 24
#: Texts are read in pieces of this size, so that a position fits in PLACE bits.
PLACE = 20
PIECE = (1 << PLACE) - 1
#: Text whose stretches make up one part of an exchange.
BYTES_PER_PART = 4 << 20
#: Text that a task scans at once; its arrays take about ten times as much.
BYTES_PER_CHUNK = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_BYTES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, PIECE + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PIECE + 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class Stretches(NamedTuple):
    """Runs of windows with one anchor: the places of the first, the last and the
    anchor, the part that the anchor falls into, 32-bit hashes of it with the
    bytes on its left and on its right, and a key: the hash of all bytes that the
    windows cover."""
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    part: np.ndarray
    sides: np.ndarray
    key: np.ndarray
    sums: np.ndarray


def substring_hashes(sums: np.ndarray, starts: np.ndarray, lengths) -> np.ndarray:
    return _mixed((sums[starts + lengths] - sums[starts]) * _DOWN[starts])


def _half(length: int) -> int:
    """Every window has this many bytes on one side of its anchor at least."""
    return (length - ANCHOR + 1) // 2


def stretches(text: bytes, length: int, parts: int) -> Stretches:
    """The stretches of one piece of text of at least ``length`` bytes."""
    codes = np.frombuffer(text, np.uint8)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTES[codes] * _UP[:len(codes)], out=sums[1:])
    count = len(codes) - ANCHOR + 1
    anchors = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * _DOWN[:count])
    low = np.uint64((1 << PLACE) - 1)
    least = (anchors & ~low) | np.arange(count, dtype=np.uint64)
    span, wanted = 1, length - ANCHOR + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wanted > span:
        least = np.minimum(least[:span - wanted], least[wanted - span:])
    at = (least & low).astype(np.int64)
    first = np.append(0, np.flatnonzero(at[1:] != at[:-1]) + 1)
    last = np.append(first[1:] - 1, len(at) - 1)
    anchor = _mixed(anchors[at[first]] ^ _MIX)
    whole = substring_hashes(sums, first, last - first + length)
    begin = np.maximum(at[first] - _half(length), 0)
    end = np.minimum(at[first] + ANCHOR + _half(length), len(codes))
    sides = np.stack([substring_hashes(sums, begin, at[first] + ANCHOR - begin),
                      substring_hashes(sums, at[first], end - at[first])], axis=1)
    return Stretches(first, last, at[first], _part(anchor, parts), (sides >> np.uint64(32)).astype(np.uint32),
                     whole, sums)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _pieces(text: bytes, length: int):
    """(offset, piece); pieces overlap so that each window lies in one."""
    for at in range(0, len(text) - length + 1, PIECE - length + 1):
        yield at, text[at:at + PIECE]


def _windows(found: Stretches, left: np.ndarray, right: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows that reach far to the left of their anchor,
    in stretches chosen by ``left``, and far to its right, in those by ``right``."""
    half = _half(length)
    first = np.append(found.first[left], np.maximum(found.first, found.anchor - (length - ANCHOR - half))[right])
    size = np.append(np.minimum(found.last, found.anchor - half)[left], found.last[right]) - first + 1
    first, size = first[size > 0], size[size > 0]
    starts = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    return starts, substring_hashes(found.sums, starts, length)


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _read(column, kind=np.uint64) -> np.ndarray:
    """All numbers of a binary column."""
    return np.frombuffer(b"".join(b or b"" for b in column.to_pylist()), kind)


def _changes(values: np.ndarray) -> np.ndarray:
    """Which entries differ from the one before; the first does."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def _by_part(chunk: int, part: np.ndarray, **columns) -> pa.Table:
    """One row for each run of equal parts; each column is a function that gives
    the bytes for the entries from a to b."""
    cuts = np.append(np.flatnonzero(_changes(part)), len(part))
    return pa.table({"part": pa.array(part[cuts[:-1]], pa.int32()),
                     "chunk": pa.array(np.full(len(cuts) - 1, chunk), pa.int32())} |
                    {name: pa.array([data(a, b) for a, b in zip(cuts, cuts[1:])], pa.binary())
                     for name, data in columns.items()})


def find_candidates(table: pa.Table) -> pa.Table:
    """For each chunk the keys of stretches ``shared`` with other chunks, and of
    those it has first the ones whose anchor, with the bytes on its ``left`` or
    ``right``, also occurs in another stretch."""
    keys, sides = _read(table.column("keys")), _read(table.column("sides"), np.uint32).reshape(-1, 2)
    sizes = [len(k) // 8 for k in table.column("keys").to_pylist()]
    order = np.lexsort((np.repeat(table.column("chunk").to_numpy(), sizes), keys))
    new = _changes(keys[order])
    first = order[new]
    chosen = {"shared": _among(keys, np.unique(keys[order][~new]))}
    for name, side in zip(("left", "right"), sides.T):
        heads = np.sort(side[first])
        chosen[name] = np.zeros(len(keys), bool)
        chosen[name][first] = _among(side[first], np.unique(heads[~_changes(heads)]))
    ends = np.cumsum([0] + sizes)
    return pa.table({"chunk": table.column("chunk")} | {
        name: pa.array([keys[a:b][c[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
        for name, c in chosen.items()})


def suffixes(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, longest: int) -> np.ndarray:
    """The bytes from each start on, as many as its size, then zeros up to
    ``longest``, then the size; so they sort as suffixes, shorter ones first."""
    out = np.zeros((len(starts), longest + 4), np.uint8)
    places = np.arange(longest)
    inside = places < sizes[:, None]
    out[:, :longest][inside] = codes[(starts[:, None] + places)[inside]]
    out[:, longest:] = sizes.astype(">u4").view(np.uint8).reshape(-1, 4)
    return out.view(f"S{longest + 4}").ravel()


def _parted(array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and sizes of suffixes."""
    both = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), array.itemsize)
    return both[:, :-4], np.ascontiguousarray(both[:, -4:]).view(">u4").ravel()


def begins_in(asked: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Which suffixes are the beginning of one in the sorted array ``level``.

    Suffixes that begin alike stand together, right after the place where the
    asked one would be, so the common prefix with the next one decides."""
    if not len(level):
        return np.zeros(len(asked), bool)
    at = np.searchsorted(level, asked)
    (text, size), (other, other_size) = _parted(asked), _parted(level[np.minimum(at, len(level) - 1)])
    apart = text != other
    common = np.where(apart.any(axis=1), apart.argmax(axis=1), text.shape[1])
    return (at < len(level)) & (common >= size) & (other_size >= size)


def merge_batches(table: pa.Table, longest: int) -> pa.Table:
    """One part of the index family: scan each chunk's suffix array, in order of
    chunks, against the levels of all earlier ones, and add it as a level.

    Returns for each chunk the keys of suffixes ``known`` from earlier chunks."""
    levels: list[np.ndarray] = []
    found = []
    rows = zip(*(table.column(c).to_pylist() for c in ("chunk", "keys", "suffixes")))
    for chunk, keys, data in sorted(rows, key=lambda r: r[0]):
        keys = np.frombuffer(keys, np.uint64)
        array = np.frombuffer(pa.decompress(data, len(keys) * (longest + 4), "zstd"), f"S{longest + 4}")
        known = np.zeros(len(keys), bool)
        for level in levels:
            known |= begins_in(array, level)
        found.append((chunk, keys[known].tobytes()))
        levels.append(array[~known])
        while len(levels) > 1 and len(levels[-2]) < 2 * len(levels[-1]):
            levels[-2:] = [np.sort(np.concatenate(levels[-2:]), kind="stable")]
    return pa.table({"chunk": pa.array([c for c, _ in found], pa.int32()),
                     "known": pa.array([k for _, k in found], pa.binary())})


def _first_alike(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each entry the one with the same key that has the smallest id."""
    order = np.lexsort((ids, keys))
    starts = np.flatnonzero(_changes(keys[order]))
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(order[starts], np.diff(np.append(starts, len(keys))))
    return out


def _same_bytes(codes: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether as many bytes as each size are equal from places a and b on."""
    out = np.ones(len(a), bool)
    apart = np.flatnonzero(a != b)
    a, b, sizes = a[apart], b[apart], sizes[apart]
    for i in range(int(sizes.max(initial=0))):
        last = np.minimum(i, sizes - 1)
        out[apart] &= codes[a + last] == codes[b + last]
    return out


def whole_characters(text: bytes, gone: np.ndarray) -> str:
    """What is left of a text without the spans ``gone``.  A character that lost some
    of its bytes goes too; what stands on the two sides of a cut is never joined to one."""
    cuts = [0, *gone.ravel().tolist(), len(text)]
    return "".join(text[a:b].decode("utf-8", "ignore") for a, b in zip(cuts[::2], cuts[1::2]))


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                   text_col: str = "text", bytes_per_chunk: int | None = None,
                   as_text: bool = False) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also
    starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes, a null one as empty; strings never cross
    documents and are judged on the input.  Returns the columns of ``docs``
    without the text, with ``n_bytes`` (before), ``kept`` (the remaining bytes)
    and ``spans`` (start and end of each removed run) added.  With ``as_text``,
    ``kept`` is text, without characters that lost some of their bytes.

    Ids must be numbers.  A null id counts as larger than all others.  Documents
    with equal ids do not remove from each other.  ``length`` must be at least 25.

    A task scans ``bytes_per_chunk`` of text at once, or ``BYTES_PER_CHUNK``.  Less takes less memory, but
    what several chunks hold is exchanged for each.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    stored = store_chunks(docs.select(F.struct(*others).alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                                      F.col(text_col).alias("text")), in_order=True,
                          bytes_per_chunk=bytes_per_chunk or BYTES_PER_CHUNK)
    size = stored.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(1, size // BYTES_PER_PART)

    longest = 2 * length - ANCHOR

    def scan(texts: list[bytes]):
        for i, text in enumerate(texts):
            for offset, piece in _pieces(text, length):
                yield i, offset, stretches(piece, length, parts)

    def texts_of(table: pa.Table) -> list[bytes]:
        return [t for b in table.to_batches() for t in as_bytes(b.column("text"))]

    def ids_of(table: pa.Table) -> np.ndarray:
        return table.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()

    def strings(texts: list[bytes], answers: pa.Table, shared: np.ndarray | None = None):
        """Text, place in it, size, key and hash of the first window of each
        stretch (with ``shared``, only of these), and of single windows that may
        repeat."""
        left, right = (np.sort(_read(answers.column(c))) for c in ("left", "right"))
        found = [(np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2]
        for i, offset, s in scan(texts):
            whole = np.arange(len(s.key)) if shared is None else np.flatnonzero(_among(s.key, shared))
            first = s.first[whole]
            found.append((np.full(len(whole), i), first + offset, s.last[whole] - first + length, s.key[whole],
                          s.key[whole] if shared is None else substring_hashes(s.sums, first, length)))
            starts, hashes = _windows(s, _among(s.key, left), _among(s.key, right), length)
            found.append((np.full(len(starts), i), starts + offset, np.full(len(starts), length), hashes, hashes))
        return [np.concatenate(x) for x in zip(*found)]

    def send_stretches(table: pa.Table) -> pa.Table:
        found = [(s.part, s.key, s.sides) for _, _, s in scan(texts_of(table))]
        found.append((np.empty(0, np.int32), np.empty(0, np.uint64), np.empty((0, 2), np.uint32)))
        part, key, sides = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((key, part))
        order = order[_changes(key[order]) | _changes(part[order])]
        part, key, sides = part[order], key[order], sides[order]
        return _by_part(table.column("chunk")[0].as_py(), part, keys=lambda a, b: key[a:b].tobytes(),
                        sides=lambda a, b: sides[a:b].tobytes())

    def send_suffixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts_of(table)
        at, start, size, key, begin = strings(texts, answers, np.sort(_read(answers.column("shared"))))
        chosen = np.unique(_first_alike(key, ids_of(table)[at]))
        part = _part(begin[chosen], parts)
        order = np.argsort(part, kind="stable")
        chosen, part = chosen[order], part[order]
        start = start + np.cumsum([0] + [len(t) for t in texts])[at]
        codes = np.frombuffer(b"".join(texts), np.uint8)
        sorted_keys: dict[int, bytes] = {}

        def array(a: int, b: int) -> bytes:
            these = chosen[a:b]
            found = suffixes(codes, start[these], size[these], longest)
            order = np.argsort(found, kind="stable")
            sorted_keys[a] = key[these][order].tobytes()
            return pa.compress(found[order].tobytes(), "zstd", asbytes=True)

        return _by_part(table.column("chunk")[0].as_py() if table.num_rows else 0, part,
                        suffixes=array, keys=lambda a, b: sorted_keys.pop(a))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, ids = texts_of(table), ids_of(table)
        known = np.sort(_read(answers.column("known")))
        at, start, size, key, _ = strings(texts, answers)
        like = _first_alike(key, ids[at])
        gone = np.flatnonzero(_among(key, known) | (ids[at[like]] < ids[at]))
        place = start + np.cumsum([0] + [len(t) for t in texts])[at]
        codes = np.frombuffer(b"".join(texts), np.uint8)
        gone = gone[_same_bytes(codes, place[gone], place[like[gone]], size[gone])]
        gone = np.array([at[gone], start[gone], start[gone] + size[gone]])
        gone = gone[:, np.argsort(gone[0], kind="stable")]
        cuts = np.searchsorted(gone[0], np.arange(table.num_rows + 1))
        kept, spans, sizes = [], [], []
        for i, text in enumerate(texts):
            depth = np.zeros(len(text) + 1, np.int64)
            np.add.at(depth, gone[1, cuts[i]:cuts[i + 1]], 1)
            np.add.at(depth, gone[2, cuts[i]:cuts[i + 1]], -1)
            out = np.cumsum(depth) > 0
            edges = np.flatnonzero(np.diff(np.append(False, out).astype(np.int8))).reshape(-1, 2)
            sizes.append(len(text))
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
            if as_text:
                kept.append(whole_characters(text, edges))
            else:
                kept.append(np.frombuffer(text, np.uint8)[~out[:-1]].tobytes() if len(edges) else text)
        return pa.table({"row": table.column("row"), "n_bytes": pa.array(sizes, pa.int64()),
                         "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
                         "spans": pa.array(spans, pa.list_(pa.struct(
                             [("start", pa.int64()), ("end", pa.int64())])))})

    by_chunk = stored.groupBy("chunk")
    first = materialize(by_chunk.applyInArrow(send_stretches, "part int, chunk int, keys binary, sides binary")
                        .groupBy("part").applyInArrow(find_candidates, "chunk int, shared binary, left binary, right binary"),
                        "repeat-candidates")
    second = materialize(by_chunk.cogroup(first.groupBy("chunk"))
                         .applyInArrow(send_suffixes, "part int, chunk int, suffixes binary, keys binary")
                         .groupBy("part").applyInArrow(lambda table: merge_batches(table, longest),
                                                       "chunk int, known binary"), "repeat-suffixes")
    answers = first.select("chunk", "left", "right").unionByName(second, allowMissingColumns=True)
    row = stored.schema["row"].dataType.simpleString()
    return (by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
                remove, f"row {row}, n_bytes long, kept {'string' if as_text else 'binary'}, "
                        "spans array<struct<start:long,end:long>>")
            .select("row.*", "n_bytes", "kept", "spans"))
