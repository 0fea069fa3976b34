"""The catalogue jobs when no audio record is usable."""

import shutil

from pyspark.sql import functions as F

from cadenza.plans import jobs


def test_an_empty_catalogue_serves_empty_answers(spark, sf_dir, scratch):
    for name in ("playlists", "sentiment_lexicon", "recommend_requests"):
        shutil.copy(f"{sf_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{sf_dir}/audio_features.parquet").withColumn("tempo", F.lit(None).cast("double")).write.parquet(f"{scratch}/audio_features.parquet")
    for job in (jobs.scale_audio_features, jobs.rebuild_catalogue, jobs.recommend):
        assert job(spark, scratch).count() == 0
