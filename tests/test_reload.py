"""Reloading topic partitions, also after a run that stopped before its commit."""

from __future__ import annotations

import pytest

from postpulse.plans import reload
from postpulse.sources.tables import read_raw
from postpulse.sources.topics import land_topic_folders


def counts(spark, target):
    return {(r.entity, r.partition): r.row_count for r in reload.partition_rows(spark, target).collect()}


def test_only_chosen_partitions_change_and_only_together(spark, sf0001, tmp_path, monkeypatch):
    root, target = str(tmp_path / "landing"), str(tmp_path / "clean")
    raw = {entity: read_raw(spark, sf0001, entity) for entity in ("pin", "geo", "user")}
    land_topic_folders(spark, raw, root, "posts", partitions=4)
    reload.reload_partitions(spark, root, "posts", target)
    before = counts(spark, target)
    assert len(before) == 12 and sum(before.values()) == sum(df.count() for df in raw.values())

    land_topic_folders(spark, {e: df.distinct() for e, df in raw.items()}, root, "posts", partitions=4)
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise RuntimeError("stopped before the commit")
        stopped.setattr(reload, "commit", stop)
        with pytest.raises(RuntimeError):
            reload.reload_partitions(spark, root, "posts", target, [1])
    assert counts(spark, target) == before
    for _ in range(2):
        reload.reload_partitions(spark, root, "posts", target, [1])
        after = counts(spark, target)
        assert {key for key in before if before[key] != after[key]} == {
            (entity, 1) for entity in raw}
    reload.reload_partitions(spark, root, "posts", target)
    assert sum(counts(spark, target).values()) == sum(df.distinct().count() for df in raw.values())
