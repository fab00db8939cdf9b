"""The bus archive: a batch is there once and whole, and each message is replayed once."""

import os
import shutil
import tempfile

import pyarrow as pa
import pytest

from keyedflow.sources.archive import ArchiveReader, ArchiveWriter
from keyedflow.streaming import archive

from .compare import spark_rows


def test_replay_goes_on_after_stops_of_both_sides(spark, sf0001, odd_dir):
    tables, root = tempfile.mkdtemp(prefix="kf-bus-"), tempfile.mkdtemp(prefix="kf-archive-")
    os.makedirs(f"{tables}/bus_messages.parquet")
    stored = 0
    for number, source in enumerate((sf0001, odd_dir)):
        shutil.copy(f"{source}/bus_messages.parquet", f"{tables}/bus_messages.parquet/part-{number}.parquet")
        got = archive.bus_archive_replay(spark, tables, out_dir=root)
        assert spark_rows(got) == spark_rows(spark.read.parquet(f"{tables}/bus_messages.parquet").select(*got.columns))
        assert got.count() > stored
        stored = got.count()
    assert archive.bus_archive_replay(spark, tables, out_dir=root).count() == stored


def _held(root: str, start: int = 0) -> list[int]:
    reader = ArchiveReader(root)
    parts = reader.partitions({"next": start}, reader.latestOffset())
    return sorted(n for part in parts for batch in reader.read(part) for n in batch.column("n").to_pylist())


def test_failed_tasks_and_repeated_batches_leave_nothing():
    root, rows = tempfile.mkdtemp(prefix="kf-archive-"), lambda *n: pa.RecordBatch.from_pydict({"n": list(n)})
    assert ArchiveReader(root).latestOffset() == ArchiveReader(root).initialOffset()

    def broken():
        yield rows(1, 2)
        raise OSError("lost")

    writer = ArchiveWriter(root)
    with pytest.raises(OSError):
        writer.write(broken())
    writer.write(iter([rows(1, 2)]))  # a second attempt whose message never arrives
    writer.commit([writer.write(iter([rows(1), rows(2)])), writer.write(iter([])), None], 0)
    assert _held(root) == [1, 2]
    again = writer.write(iter([rows(1, 2)]))
    writer.commit([again], 0)
    writer.abort([writer.write(iter([rows(8)]))], 1)
    assert _held(root) == [1, 2]
    writer.commit([writer.write(iter([rows(3)]))], 1)
    assert (_held(root), _held(root, 1)) == ([1, 2, 3], [3])
