"""Idempotent batch writes, replacing and patching records."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from archivum.sources import store


def test_write_batch_is_idempotent(spark):
    table = tempfile.mkdtemp(prefix="archivum-test-store-") + "/t"
    df = spark.range(10).withColumn("kind", F.when(F.col("id") % 2 == 0, "a").otherwise("b"))
    assert store.write_batch(df, table, "b1", partition_by=["kind"]) is True
    assert store.write_batch(df, table, "b1", partition_by=["kind"]) is False
    assert store.write_batch(df.limit(3), table, "b2") is True
    assert store.read_committed(spark, table).count() == 13


def test_replace_reports_orphans_and_patch_sets_null(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "k string, v string, w int")
    updates = spark.createDataFrame([("b", "z", 3), ("c", "q", 4)], "k string, v string, w int")
    replaced, orphans = store.replace_records(target, updates, "k")
    assert sorted(tuple(r) for r in replaced.collect()) == [("a", "x", 1), ("b", "z", 3)]
    assert [r["k"] for r in orphans.collect()] == ["c"]
    patches = spark.createDataFrame([("a", None)], "k string, nv string")
    out = store.patch_records(target, patches, "k", {"v": "nv"})
    got = {r["k"]: (r["v"], r["w"], r["patched"]) for r in out.collect()}
    assert got == {"a": (None, 1, True), "b": ("y", 2, False)}
