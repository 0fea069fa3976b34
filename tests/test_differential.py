"""Our scaling and encoding agree with MLlib's stages; merging playlist
exports is order-independent."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cadenza.operators import audio
from cadenza.operators.playlists import current_playlists, merge_playlists
from cadenza.schemas import AUDIO_FEATURES, KEY_COLUMNS, SCALED_COLUMNS
from cadenza.sources.tables import read_tables
from tests.compare import normalized


def test_scaling_matches_mllib_min_max_scaler(spark, sf_dir):
    accepted = audio.accepted_audio(read_tables(spark, sf_dir, "audio_features")["audio_features"])
    ours = audio.scale_audio_features(accepted, audio.fit_feature_stats(accepted))
    assembled = VectorAssembler(inputCols=AUDIO_FEATURES, outputCol="raw").transform(accepted)
    model = MinMaxScaler(inputCol="raw", outputCol="scaled").fit(assembled)
    theirs = model.transform(assembled).select("uri", vector_to_array("scaled").alias("v"))
    got = {r.uri: [r[c] for c in SCALED_COLUMNS] for r in ours.collect()}
    for r in theirs.collect():
        assert got[r.uri] == pytest.approx(list(r.v), abs=1e-12)


def test_one_hot_matches_mllib_encoder(spark, sf_dir):
    accepted = audio.accepted_audio(read_tables(spark, sf_dir, "audio_features")["audio_features"])
    valid = accepted.where(F.col("key") >= 0)  # the encoder rejects negative categories
    ours = audio.scale_audio_features(valid, audio.fit_feature_stats(valid))
    encoder = OneHotEncoder(inputCols=["key", "mode"], outputCols=["k", "m"]).fit(valid)
    theirs = encoder.transform(valid).select("uri", vector_to_array("k").alias("k"), vector_to_array("m").alias("m"))
    got = {r.uri: ([r[c] for c in KEY_COLUMNS], r.mode0) for r in ours.collect()}
    for r in theirs.collect():
        keys, mode0 = got[r.uri]
        assert [2 * x for x in keys] == list(r.k)
        assert [2 * mode0] == list(r.m)


def test_merging_exports_in_any_order_gives_the_current_store(spark, sf_dir):
    playlists = read_tables(spark, sf_dir, "playlists")["playlists"]
    slices = [r[0] for r in playlists.select("slice_file").distinct().collect()]
    random.Random(7).shuffle(slices)
    store = current_playlists(playlists.where(F.col("slice_file") == slices[0]))
    for name in slices[1:]:
        store = merge_playlists(store, playlists.where(F.col("slice_file") == name))
    want = normalized([tuple(r) for r in current_playlists(playlists).collect()])
    assert normalized([tuple(r) for r in store.collect()]) == want
