"""Stored catalogue versions: served while the input stays, replaced when it changes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from cadenza.plans import jobs, versions


def _copy(source, target, keep=lambda table: table):
    for name in versions.INPUTS:
        pq.write_table(keep(pq.read_table(f"{source}/{name}.parquet")), os.path.join(target, f"{name}.parquet"))


def test_a_version_is_reused_until_a_table_changes(spark, sf_dir, scratch):
    _copy(sf_dir, scratch, lambda t: t.slice(0, 40) if "pid" in t.column_names else t)
    first = versions.catalogue_version(spark, scratch)
    before = jobs.publish_song_info(spark, scratch).count()
    other_session = spark.newSession()
    assert versions.catalogue_version(other_session, scratch) == first
    _copy(sf_dir, scratch, lambda t: t.slice(0, 80) if "pid" in t.column_names else t)
    second = versions.catalogue_version(spark, scratch)
    assert second.root != first.root
    assert jobs.publish_song_info(spark, scratch).count() > before
    added = versions.compare_versions(spark, first, second).where("change = 'added'").count()
    assert added > 0
    assert versions.compare_versions(spark, second, second).isEmpty()


def test_comparison_tells_added_removed_and_moved_tracks(spark, scratch):
    from cadenza.plans.catalogue import CatalogueOutput
    from cadenza.sources.snapshot import save_snapshot

    def version(name, rows):
        out = CatalogueOutput(f"{scratch}/{name}")
        out.version = save_snapshot(spark.createDataFrame(rows, "id string, features array<double>"), [], out.snapshot)
        return out

    old = version("old", [("gone", [1.0, 2.0]), ("same", [1.0, 2.0]), ("moved", [1.0, 2.0])])
    new = version("new", [("new", [1.0, 2.0]), ("same", [1.0, 2.0]), ("moved", [1.5, 1.0])])
    got = {tuple(r) for r in versions.compare_versions(spark, old, new).collect()}
    assert got == {("gone", "removed", None), ("new", "added", None), ("moved", "moved", 1.0)}


def test_a_deleted_version_is_not_served(spark, scratch):
    entry = [("made-up input", f"{scratch}/deleted", "v1", 1)]
    spark.createDataFrame(entry, versions._COMMITS).write.mode("append").parquet(versions._commits(spark))
    assert versions.find_version(spark, "made-up input") is None
