"""Files of token ids, in document order.

A file is a table of blocks written by Spark's own committed writer, so a lost
task leaves no half-written block.  Each row holds the part and number that
order it, the ids and lengths of its documents, and the ids of all of them in
one block of :mod:`keyedflow.llm.idcoder`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.bpe import ROWS_AT_ONCE, read_tokenizer, text_encoder
from keyedflow.llm.common import as_bytes
from keyedflow.llm.idcoder import decode_block, encode_block

IDS_PER_BLOCK = 1 << 21


def write_id_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                   id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write all ids to a new folder in
    ascending order of document id.

    A null text has only the end id.  Null ids come first; documents with equal
    ids are ordered by text.  A document lies in one block, and a block closes
    once it holds ``IDS_PER_BLOCK`` ids."""
    tokenizer = read_tokenizer(tokenizer_path)
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"part int, number int, doc_ids array<{kind}>, lengths array<int>, block binary"

    def run(batches):
        encoder = text_encoder(tokenizer)
        alphabet = max(len(encoder.names), end_id + 1)
        end = np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        names: list = []
        coded: list[bytes] = []
        held = 0

        def block():
            ids = np.frombuffer(b"".join(coded), "<u4")
            return pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "doc_ids": [names],
                 "lengths": [[len(c) // 4 for c in coded]], "block": [encode_block(ids, alphabet)]},
                schema=layout)

        layout = None
        for whole in batches:
            layout = layout or pa.schema([
                ("part", pa.int32()), ("number", pa.int32()),
                ("doc_ids", pa.list_(whole.schema.field("doc_id").type)),
                ("lengths", pa.list_(pa.int32())), ("block", pa.binary())])
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                for name, ids in zip(batch.column("doc_id").to_pylist(),
                                     encoder.encode_all(as_bytes(batch.column("text")))):
                    names.append(name)
                    coded.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= IDS_PER_BLOCK:
                        yield block()
                        names, coded, held, number = [], [], 0, number + 1
        if names:
            yield block()

    rows.mapInArrow(run, schema).write.parquet(path)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before it in all files), ``n_tokens`` and
    ``ids`` of each document, decoded from the files."""
    files = spark.read.parquet(path)
    before = (Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    starts = (files.select("part", "number", F.aggregate(
                  "lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
              .withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                lengths = np.array(row.column("lengths")[0].as_py(), np.int64)
                data = decode_block(row.column("block")[0].as_py()).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                cuts = (4 * np.append(0, ends)).tolist()
                whole = pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lengths), row.column(c)[0].as_py(), np.int32))
                     for c in ("part", "number")]
                    + [row.column("doc_ids").flatten(), pa.array(ends - lengths), pa.array(lengths),
                       pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    ["part", "number", "doc_id", "inside", "n_tokens", "ids"])
                for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                    yield whole.slice(at, ROWS_AT_ONCE)

    found = files.mapInArrow(run, f"part int, number int, doc_id {kind}, inside long, "
                                  "n_tokens long, ids binary")
    return (found.join(starts, ["part", "number"])
            .select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids"))
