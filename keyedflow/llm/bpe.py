"""BPE encoding and decoding with a tokenizer file of the ``tokenizers`` library.

For tokenizers that drop white space: words between ASCII white space are
encoded on their own, so each task encodes every distinct word once.

Plain texts are cut into pieces by the tokenizer's own pattern right here, and the
library's model encodes each distinct piece once.  Normalizing and cutting take the
library several times as long as the model.

Long stretches without white space are cut into halves, again and again; the
pieces are encoded side by side and then joined in pairs up the tree.  At each
join a window of tokens around it is encoded anew, and grows until its outer
tokens agree with those the two sides had: BPE tokens depend on their
neighbours only, so everything beyond an agreeing token stays as it is.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from keyedflow.llm.common import as_bytes

#: Words longer than this go through the tree.
LONG_WORD = 1024
#: Memory for words that a task has encoded, at about so much for each beside its bytes.
BYTES_KEPT = 32 << 20
BYTES_PER_WORD = 130
#: Rows of a batch handed on at once, which bounds what a task holds.
ROWS_AT_ONCE = 500
#: Letters beside a-z and A-Z that have one lower case and no other normal form.
ACCENTED = "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LETTERS = f"a-zA-Z{ACCENTED}"


class Token(NamedTuple):
    id: int
    start: int
    end: int


def piece_pattern(definition: dict) -> re.Pattern | None:
    """What the pieces of a lower-cased plain text match, for tokenizers that
    lower-case a text and encode each match of one pattern byte by byte; else None."""
    match definition:
        case {"normalizer": {"type": "Sequence", "normalizers": [
                    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"}]},
              "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
                    {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]},
              "post_processor": None}:
            if "\\" not in re.sub(r"\[.*?\]", "", pattern):  # classes stand in brackets only
                return re.compile(pattern.replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9"))
    return None


class Pieces(dict):
    """Ids of pieces, each encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self.encode(piece)
        return ids


class TextEncoder:
    def __init__(self, tokenizer_json: str, long_word: int = LONG_WORD):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.long_word = long_word
        added = self.tokenizer.get_added_tokens_decoder().values()
        names = "|".join(re.escape(t.content) for t in added)
        self.special = re.compile(f"({names})" if names else "(?!)")
        self.pattern = piece_pattern(json.loads(tokenizer_json))
        space = r" \t-\r"
        self.plain = re.compile(f"(?:[{space}]*+[!-~{ACCENTED}]{{1,{long_word}}}+(?![^{space}]))*+[{space}]*+")
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_names = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in ACCENTED}
        self.model = self.tokenizer.model
        self.pieces = Pieces(self._encode_piece)
        self.known: dict[bytes, bytes] = {}
        self.held = 0
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.names = np.full(max(names.values(), default=-1) + 1, "", object)
        for name, i in names.items():
            self.names[i] = name

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if self.held > BYTES_KEPT:
            self.known.clear()
            self.pieces.clear()
            self.held = 0
        out = [self._encode_plain(t) for t in texts]
        others = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(others, self._encode_words([texts[i] for i in others])):
            out[i] = ids
        return out

    def _encode_plain(self, text: bytes) -> bytes | None:
        """Ids of a text of printable ASCII, accented letters and white space, without
        long words; None for any other."""
        name = text.decode()
        if self.pattern is None or not self.plain.fullmatch(name) or self.special.search(name):
            return None
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(name.lower())))

    def _encode_piece(self, piece: str) -> bytes:
        name = piece if piece.isascii() else piece.translate(self.byte_names)
        ids = [t.id for t in self.model.tokenize(name)]
        self.held += len(piece) + 4 * len(ids) + BYTES_PER_WORD
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_words(self, texts: list[bytes]) -> list[bytes]:
        split = [t.split() for t in texts]
        new = list({w for words in split for w in words if w not in self.known})
        plain = {w: ids for w in new if (ids := self._encode_plain(w)) is not None}
        self.known.update(plain)
        self._learn([w for w in new if len(w) <= self.long_word and w not in plain])
        for word in new:
            if len(word) > self.long_word and word not in plain:
                parts = filter(None, self.special.split(word.decode()))  # taken out first
                ids = [t.id for p in parts for t in self.encode_unbroken(p)]
                self.known[word] = np.array(ids, "<u4").tobytes()
        self.held += sum(len(w) + len(self.known[w]) + BYTES_PER_WORD for w in new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, words: list[bytes], together: int = 256) -> None:
        """Encode words, many to a text; offsets tell whose each token is."""
        groups = [words[i:i + together] for i in range(0, len(words), together)]
        found = self.tokenizer.encode_batch([b" ".join(g).decode() for g in groups],
                                            add_special_tokens=False)
        for group, encoding in zip(groups, found):
            ids = np.array(encoding.ids, "<u4")
            starts = np.array([a for a, _ in encoding.offsets], np.int64)
            begins = np.cumsum([0] + [len(w.decode()) + 1 for w in group])
            cuts = np.searchsorted(starts, begins).tolist()
            data = ids.tobytes()
            for word, a, b in zip(group, cuts, cuts[1:]):
                self.known[word] = data[4 * a:4 * b]

    def _tokens(self, text: str, shift: int) -> list[Token]:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [Token(i, a + shift, b + shift) for i, (a, b) in zip(found.ids, found.offsets)]

    def encode_unbroken(self, text: str) -> list[Token]:
        """Tokens of one long text, by halves."""
        cuts = [0, len(text)]
        while cuts[1] > self.long_word:
            cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
        pieces = self.tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])],
                                             add_special_tokens=False)
        parts = [[Token(i, a + s, b + s) for i, (a, b) in zip(p.ids, p.offsets)]
                 for p, s in zip(pieces, cuts)]
        while len(parts) > 1:
            parts = [self._join(text, parts[i], parts[i + 1], cuts[i], cuts[min(i + 2, len(cuts) - 1)])
                     if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
            cuts = cuts[::2] if len(cuts) % 2 else [*cuts[::2], cuts[-1]]
        return parts[0]

    def _join(self, text: str, left: list[Token], right: list[Token], begin: int,
              end: int) -> list[Token]:
        reach = 4
        while True:
            i = max(0, len(left) - reach)
            while i and left[i].start < left[i - 1].end:
                i -= 1
            a = left[i].start if i else begin
            b = right[reach].end if reach < len(right) else end
            window = self._tokens(text[a:b], a)
            left_agrees = not i or window[:2] == left[i:i + 2]
            if left_agrees and b == end:
                return left[:i] + window
            if left_agrees:
                at = {t: k for k, t in enumerate(right)}
                for k in range(len(window) - 1):
                    j = at.get(window[k])
                    if (j and window[k].start >= max(window[k - 1].end, right[j - 1].end)
                            and window[k:k + 2] == right[j:j + 2]):
                        return left[:i] + window[:k] + right[j:]
            reach *= 2

    def decode(self, ids: bytes) -> str:
        """The text the library's ``decode`` gives without a decoder: the
        tokens' names with spaces between."""
        return " ".join(self.names[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition (a few MB), read where the job starts and sent
    to the tasks, which need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of each
    row.  A null text has no ids."""
    tokenizer = read_tokenizer(tokenizer_path)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches):
        encoder = text_encoder(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = encoder.encode_all(as_bytes(batch.column("text")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())],
                                                 ["doc_id", "ids"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with the column ``decoded`` added, the text of its ``ids``."""
    tokenizer = read_tokenizer(tokenizer_path)

    def run(batches):
        encoder = text_encoder(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                texts = [encoder.decode(i) for i in as_bytes(batch.column("ids"))]
                yield batch.append_column("decoded", pa.array(texts, pa.string()))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, decoded string")
