"""Streams give the batch jobs' results, also after a restart; fitted models save, reload and score."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloop.plans import models, registry
from ledgerloop.streaming import scoring


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_champion_roundtrip_scores_and_stream_scoring(spark, small_dir, scratch):
    rt = models.model_roundtrip(spark, small_dir, root=scratch)
    assert rt.where("NOT equal").count() == 0
    assert rt.where("score_saved < 0 OR score_saved > 1").count() == 0
    streamed = scoring.stream_scoring(spark, small_dir, root=f"{scratch}/stream")
    batch = models.score_requests(spark, small_dir)
    key = ["request_id", "accepted", "error", "model_version"]
    assert rows(streamed.select(*key)) == rows(batch.select(*key))
    active = registry.active_model_asof(spark, small_dir)
    joined = batch.where("accepted AND error IS NULL").join(active.select("request_id", F.col("model_version").alias("m")),
                                                             "request_id")
    assert joined.where("m <> model_version").count() == 0
