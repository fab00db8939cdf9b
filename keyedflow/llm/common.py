"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than space, tab, newline, vertical tab,
#: form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def remainder_is(doc_id: Column | str, modulus: int, remainder: int) -> Column:
    """Whether crc32 of the id's text leaves ``remainder``; false for a null id."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string")) % modulus == remainder, F.lit(False))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def by_size(texts: list[bytes], size: int) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``size`` bytes; a longer text comes alone."""
    part, held = [], 0
    for text in texts:
        if part and held + len(text) > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def folded_words(text: bytes) -> list[bytes]:
    """Words of a text with A-Z lower-cased; ``bytes`` methods treat exactly
    the ASCII letters and the six ASCII white-space characters."""
    return text.lower().split()


def data_size(df: DataFrame, *columns: str) -> tuple[int, int]:
    """Number of rows, and of bytes in the named string or binary columns."""
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in columns), F.lit(0))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size.cast("long"))).first()
    return rows, total or 0
