"""Moving the bus: the copy has no gaps, and groups go on where they were."""

import pytest

from keyedflow.plans import migration

from .compare import assert_same
from .conftest import duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_positions_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(migration.bus_migration(spark, tables), duck(tables), migration.BUS_MIGRATION_SQL)


def test_groups_read_the_same_messages_from_the_copy(spark, odd_dir, tmp_path):
    positions = migration.bus_migration(spark, odd_dir, f"{tmp_path}/moved").collect()
    content = lambda r: (r.offset, r.key, r.value, r.timestamp, r.timestampType)
    old, new = {}, {}
    for r in spark.read.parquet(f"{odd_dir}/bus_messages.parquet").collect():
        old.setdefault((r.topic, r.partition), {})[r.offset] = content(r)
    for r in spark.read.parquet(f"{tmp_path}/moved/messages").collect():
        new.setdefault((r.topic, r.partition), []).append(content(r))
    assert old.keys() == new.keys()
    for place, found in new.items():
        found.sort(key=lambda m: m[0])
        assert [m[0] for m in found] == list(range(len(old[place])))
        assert [m[1:] for m in found] == [old[place][o][1:] for o in sorted(old[place])]
    for p in positions:
        before = old.get((p.topic, p.partition), {})
        rest = [before[o][1:] for o in sorted(before) if o >= p.offset]
        assert [m[1:] for m in new.get((p.topic, p.partition), [])[p.new_offset:]] == rest


def test_counts_over_several_cells(spark):
    row = lambda *offsets: spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    got = migration.messages_before(row(3, 3, 5, 17, 40), row(0, 5, 18, 99), cell=10).collect()
    assert {r.offset: (r.before, r.left) for r in got} == {
        0: (0, 4), 3: (0, 4), 5: (1, 3), 17: (2, 2), 18: (3, 1), 40: (3, 1), 99: (4, 0)}
