"""Streams give the batch result, across micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from archivum.operators import messages as msg
from archivum.plans.ingest import IngestRun
from archivum.sources.tables import Tables
from archivum.streaming import ingest as ingest_streaming
from archivum.streaming import notifications as note_streaming


def test_horizon_dedup_stream_equals_batch(spark, small):
    out = tempfile.mkdtemp(prefix="archivum-test-dedup-")
    got = {r["message_id"] for r in note_streaming.dedup_events(spark, small, out).collect()}
    want = {r["message_id"] for r in msg.dedup_within_horizon_batch(Tables(spark, small).notifications, 5).collect()}
    assert got == want
    again = {r["message_id"] for r in note_streaming.dedup_events(spark, small, out).collect()}
    assert again == got


def _split_registry(spark, root, parts: int) -> str:
    """A copy of the registry in several files, so the stream sees several micro-batches."""
    folder = tempfile.mkdtemp(prefix="archivum-test-registry-")
    pk = Tables(spark, root).packages.withColumn("_part", F.abs(F.hash("identifier")) % parts)
    for p in range(parts):
        pk.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp{p}")
        src = [f for f in os.listdir(f"{folder}/tmp{p}") if f.endswith(".parquet")][0]
        shutil.copy(f"{folder}/tmp{p}/{src}", f"{folder}/packages-{p}.parquet")
    return folder


def test_ingest_stream_matches_batch_for_single_version_packages(spark, small):
    stream_root = _split_registry(spark, small, 3)
    out = tempfile.mkdtemp(prefix="archivum-test-stream-")
    got = ingest_streaming.ingest_stream(spark, small, out, stream_root=stream_root, files_per_trigger=1)
    batch = IngestRun(Tables(spark, small)).outcomes
    single = (Tables(spark, small).packages.dropDuplicates(["identifier", "modified_time"])
              .groupBy("identifier").count().where(F.col("count") == 1).select(F.col("identifier").alias("package_id")))
    cols = ["package_id", "outcome", "stage", "is_deposit"]
    a = {tuple(r) for r in got.join(single, "package_id", "left_semi").select(*cols).collect()}
    b = {tuple(r) for r in batch.join(single, "package_id", "left_semi").select(*cols).collect()}
    assert a == b
    assert got.count() == got.select("package_id").distinct().count()
    # A restart from the checkpoint finds nothing new and repeats nothing.
    again = ingest_streaming.ingest_stream(spark, small, out, stream_root=stream_root, files_per_trigger=1)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in got.collect()}
