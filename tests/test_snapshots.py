"""Versioned snapshot tables: a replayed version is rebuilt from the same
base and leaves the table as it was; unfinished versions are ignored."""

import os

from lodestat.operators.snapshots import SnapshotTable, finished_versions, version_path
from lodestat.plans import observations as obs

SCHEMA = "k string, y int, v double"


def test_replayed_upsert_changes_nothing(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t", ["k", "y"], SCHEMA)
    b0 = spark.createDataFrame([("a", 1, 1.0), ("a", None, 2.0)], SCHEMA)
    b1 = spark.createDataFrame([("a", None, 5.0), ("b", 2, 3.0)], SCHEMA)
    table.upsert(b0, 0)
    table.upsert(b1, 1)
    once = sorted(table.read().collect(), key=str)
    table.upsert(b1, 1)                      # the same micro-batch again
    assert sorted(table.read().collect(), key=str) == once
    assert sorted(once, key=str) == sorted([("a", 1, 1.0), ("a", None, 5.0), ("b", 2, 3.0)], key=str)


def test_unfinished_version_is_ignored(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t", ["k", "y"], SCHEMA)
    table.upsert(spark.createDataFrame([("a", 1, 1.0)], SCHEMA), 0)
    os.makedirs(version_path(f"{scratch}/t", 1))   # a crash left a folder without _SUCCESS
    assert finished_versions(spark, f"{scratch}/t") == [0]
    assert table.read().count() == 1


def test_replayed_merge_of_observations_changes_nothing(spark, sf001, scratch):
    from lodestat.streaming.observations import CURRENT_SCHEMA
    rows = obs.read_observations(spark, sf001)
    first, second = rows.randomSplit([0.5, 0.5], seed=11)
    table = SnapshotTable(spark, f"{scratch}/cur", obs.OBSERVATION_KEY, CURRENT_SCHEMA)
    for batch_id, batch in [(0, first), (1, second), (1, second)]:
        table.replace(obs.merge_observations(table.read(before=batch_id), batch), batch_id)
    got, full = table.read(), obs.current_observations(rows)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def _files(folder):
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names}


def test_small_merge_writes_only_its_buckets(spark, scratch, monkeypatch):
    table = SnapshotTable(spark, f"{scratch}/t", ["k", "y"], SCHEMA, buckets=16)
    rows = {(f"k{i}", None if i % 7 == 0 else i): float(i) for i in range(400)}
    frame = lambda held: spark.createDataFrame([(*k, v) for k, v in held.items()], SCHEMA)
    content = lambda: {(r.k, r.y): r.v for r in table.read().collect()}
    table.upsert(frame(rows), 0)
    before = _files(scratch)
    few = {("k7", None): -1.0, ("k8", 8): -2.0}
    table.upsert(frame(few), 1)
    rows |= few
    assert content() == rows
    assert len([n for n in os.listdir(f"{version_path(f'{scratch}/t', 1)}/some=16") if n.startswith("bucket=")]) <= 2
    after = _files(scratch)
    assert {f: after[f] for f in before} == before          # nothing old is touched
    table.upsert(frame({("k9", 9): 5.0}), 1)                # the version is there already
    assert content() == rows and _files(scratch) == after
    monkeypatch.setattr("lodestat.operators.snapshots.MOST_VERSIONS", 2)
    table.upsert(frame({("new", 1): 1.0}), 2)               # gathers all buckets again
    rows[("new", 1)] = 1.0
    assert content() == rows and os.path.isdir(f"{version_path(f'{scratch}/t', 2)}/all=16")
    table.replace(frame(few), 3)
    table.upsert(frame({("k8", 8): 0.0}), 4)
    assert content() == {("k7", None): -1.0, ("k8", 8): 0.0}


def test_repeated_run_of_current_observations_writes_nothing(spark, sf001, scratch):
    first = obs.run_current_observations(spark, sf001, f"{scratch}/current").count()
    before = _files(scratch)
    assert obs.run_current_observations(spark, sf001, f"{scratch}/current").count() == first
    assert _files(scratch) == before
