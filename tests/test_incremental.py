from __future__ import annotations

import pytest

from crashlens.operators import merge
from crashlens.operators.merge import merge_by_key, read_merged
from crashlens.plans.etl import FINAL_COLUMNS, JobParams, final_from_crashes
from crashlens.plans.incremental import upsert_batches
from crashlens.plans.quality import latest_versions
from crashlens.sources import ledger
from crashlens.sources.crash_reports import load_crash_reports


def rows_of(df):
    return sorted(map(repr, df.select(*FINAL_COLUMNS).collect()))


def test_upsert_equals_job_over_latest_versions(spark, odd, tmp_path):
    p = JobParams(start_year=2015)
    expected = rows_of(final_from_crashes(spark, latest_versions(load_crash_reports(spark, odd)), odd, p))
    two = upsert_batches(spark, odd, str(tmp_path / "t2"), batches=2, params=p, buckets=4)
    assert rows_of(two) == expected
    five = upsert_batches(spark, odd, str(tmp_path / "t5"), batches=5, params=p, buckets=4)
    assert rows_of(five) == expected
    # A rerun finds every batch committed and leaves the table as it is.
    again = upsert_batches(spark, odd, str(tmp_path / "t5"), batches=5, params=p, buckets=4)
    assert rows_of(again) == expected


def test_merge_replaces_deletes_and_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "m")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c")], "k long, v string")
    merge_by_key(target, first, ["k"], buckets=4)
    update = spark.createDataFrame([(2, "B")], "k long, v string")
    touched = spark.createDataFrame([(2,), (3,)], "k long")
    for _ in range(2):
        merge_by_key(target, update, ["k"], touched=touched, buckets=4)
    assert sorted((r.k, r.v) for r in read_merged(spark, target).collect()) == [(1, "a"), (2, "B")]


def test_versioned_merge_keeps_newest(spark, tmp_path):
    target = str(tmp_path / "v")
    merge_by_key(target, spark.createDataFrame([(1, 5, "new")], "k long, ver int, v string"), ["k"], version_col="ver")
    merge_by_key(target, spark.createDataFrame([(1, 3, "old"), (2, 1, "x")], "k long, ver int, v string"), ["k"], version_col="ver")
    assert sorted((r.k, r.v) for r in read_merged(spark, target).collect()) == [(1, "new"), (2, "x")]


def test_stopped_merge_loses_nothing(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "s")
    rows = lambda value: spark.createDataFrame([(1, value), (2, value)], "k long, v string")
    merge_by_key(target, rows("old"), ["k"])
    held = lambda: {(r.k, r.v) for r in read_merged(spark, target).collect()}
    # a stop while writing, and one between writing and the ledger entry
    with pytest.raises(Exception, match="stopped"):
        merge_by_key(target, rows("new").selectExpr("k", "if(k = 2, raise_error('stopped'), v) as v"), ["k"])
    assert held() == {(1, "old"), (2, "old")}
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ledger, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        merge_by_key(target, rows("new"), ["k"])
    assert held() == {(1, "old"), (2, "old")}
    merge_by_key(target, rows("new"), ["k"])
    assert held() == {(1, "new"), (2, "new")}


def test_many_merges_and_an_emptied_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "COMPACT_AFTER", 3)
    target = str(tmp_path / "c")
    for i in range(6):
        merge_by_key(target, spark.createDataFrame([(i % 4, i)], "k long, v int"), ["k"], buckets=2)
    assert {tuple(r) for r in read_merged(spark, target).collect()} == {(0, 4), (1, 5), (2, 2), (3, 3)}
    assert len(merge.unused_folders(spark, target)) >= 4
    merge_by_key(target, spark.createDataFrame([], "k long, v int"), ["k"], touched=spark.range(4).toDF("k"))
    assert read_merged(spark, target).collect() == [] and read_merged(spark, target).columns == ["k", "v"]
