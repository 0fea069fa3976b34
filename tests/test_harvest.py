"""Fetch planning, batched lookups and their replies."""

from __future__ import annotations

import duckdb

from cadenza.operators import harvest
from cadenza.plans import jobs


def test_plan_covers_every_missing_id_once(spark, sf_dir):
    plan = jobs.plan_feature_fetch(spark, sf_dir).collect()
    ids = [r.id for r in plan]
    assert len(ids) == len(set(ids))
    want = duckdb.sql(
        f"""
        SELECT DISTINCT regexp_extract(u, '([\\p{{L}}\\p{{M}}\\p{{Nd}}\\p{{Pc}}]+)$', 1) AS id
        FROM (SELECT unnest(tracks).track_uri AS u FROM '{sf_dir}/playlists.parquet')
        WHERE regexp_extract(u, '([\\p{{L}}\\p{{M}}\\p{{Nd}}\\p{{Pc}}]+)$', 1) <> ''
        EXCEPT SELECT id FROM '{sf_dir}/audio_features.parquet'
        """
    ).fetchall()
    assert set(ids) == {r[0] for r in want}


def test_batches_are_full_but_one_per_shard(spark):
    ids = spark.createDataFrame([(f"id{i:04d}",) for i in range(250)], "id string")
    plan = harvest.pack_batches(ids, batch_size=100, shard_rows=1000).collect()
    sizes = {}
    for r in plan:
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert sorted(sizes.values()) == [50, 100, 100]
    split = harvest.pack_batches(ids, batch_size=100, shard_rows=100).collect()
    per_shard = {}
    for r in split:
        per_shard.setdefault(r.shard, {}).setdefault(r.batch_no, 0)
        per_shard[r.shard][r.batch_no] += 1
    assert sum(sum(b.values()) for b in per_shard.values()) == 250
    for batches in per_shard.values():
        assert all(n <= 100 for n in batches.values())
        assert sum(1 for n in batches.values() if n < 100) <= 1


def test_failed_lookups_become_rows_and_records_survive(spark):
    ids = spark.createDataFrame([(f"t{i:03d}",) for i in range(230)], "id string")
    batches = harvest.batch_requests(harvest.pack_batches(ids, batch_size=100, shard_rows=1000))

    def lookup(batch):
        # a made-up feature service: fails on one batch, knows only even ids
        if "t100" in batch:
            raise TimeoutError("service unavailable")
        return [{"id": i, "uri": f"music:track:{i}", "tempo": 1.0} if int(i[1:]) % 2 == 0 else None for i in batch]

    replies = harvest.fetch_audio_features(batches, lookup, concurrency=2).cache()
    failed = harvest.failed_batches(replies).collect()
    assert len(failed) == 1 and "unavailable" in failed[0].error
    records = harvest.drop_missing_features(replies).collect()
    kept = sorted(r.id for r in records)
    expected = sorted(f"t{i:03d}" for i in range(230) if i % 2 == 0 and not (100 <= i < 200))
    assert kept == expected
    assert all(r.uri == f"music:track:{r.id}" and r.tempo == 1.0 for r in records)
