"""An archive of bus messages that streams write and replay.

The archive is a folder.  Each task of a micro-batch writes a segment, an Arrow stream
with compressed columns; when all are written, one small file under ``batches`` names
them.  Readers see only segments that are named there: a batch is in the archive whole or not at all,
segments of failed tasks are never read, and a batch that comes again changes nothing.

``register(spark)`` makes the format ``bus_archive`` known to a session, for
``writeStream`` and ``readStream`` with the option ``path``.  The path must be one that all
executors reach; a reader's position is the number of the next batch.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceStreamArrowWriter, DataSourceStreamReader, InputPartition,
                                    WriterCommitMessage)

from .schemas import BUS_SCHEMA


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path.rstrip("/")))


def _batches(path: str) -> list[int]:
    """Numbers of the batches in the archive."""
    files, root = _folder(path)
    found = files.get_file_info(fs.FileSelector(f"{root}/batches", allow_not_found=True))
    return sorted(int(f.base_name[:-5]) for f in found if f.base_name.endswith(".json"))


@dataclass
class Segment(WriterCommitMessage):
    name: str | None


class ArchiveWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Segment:
        files, root = _folder(self.path)
        name, writer = f"{uuid.uuid4().hex}.arrow", None
        for batch in iterator:
            if writer is None:
                files.create_dir(f"{root}/segments", recursive=True)
                out = files.open_output_stream(f"{root}/segments/{name}")
                writer = pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
            writer.write_batch(batch)
        if writer is None:
            return Segment(None)
        writer.close()
        out.close()
        return Segment(name)

    def commit(self, messages: list[Segment | None], batchId: int) -> None:
        if batchId in _batches(self.path):
            return
        files, root = _folder(self.path)
        files.create_dir(f"{root}/batches", recursive=True)
        unnamed = f"{root}/batches/{uuid.uuid4().hex}.tmp"
        with files.open_output_stream(unnamed) as out:
            out.write(json.dumps([m.name for m in messages if m is not None and m.name]).encode())
        files.move(unnamed, f"{root}/batches/{batchId:020d}.json")

    def abort(self, messages: list[Segment | None], batchId: int) -> None:
        """Nothing to undo: segments that no batch names are not part of the archive."""


@dataclass
class ArchivePart(InputPartition):
    name: str


class ArchiveReader(DataSourceStreamReader):
    def __init__(self, path: str):
        self.path = path

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        return {"next": max(_batches(self.path), default=-1) + 1}

    def partitions(self, start: dict, end: dict) -> list[ArchivePart]:
        files, root = _folder(self.path)
        parts = []
        for number in _batches(self.path):
            if start["next"] <= number < end["next"]:
                with files.open_input_stream(f"{root}/batches/{number:020d}.json") as batch:
                    parts += [ArchivePart(name) for name in json.loads(batch.read())]
        return parts

    def read(self, partition: ArchivePart) -> Iterator[pa.RecordBatch]:
        files, root = _folder(self.path)
        with files.open_input_stream(f"{root}/segments/{partition.name}") as data:
            yield from pa.ipc.open_stream(data)


class BusArchive(DataSource):
    """The format ``bus_archive``."""

    @classmethod
    def name(cls) -> str:
        return "bus_archive"

    def schema(self):
        return BUS_SCHEMA

    def streamWriter(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])

    def streamReader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"])


def register(spark: SparkSession) -> None:
    spark.dataSource.register(BusArchive)
