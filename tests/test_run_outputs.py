"""What a run writes, over tables with a dangling reference and fields that no schema declares."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from archivum.config import DEFAULT
from archivum.plans.ingest import IngestRun
from archivum.sources.tables import Tables
from archivum.streaming.ingest import process_packages, read_stream_outcomes

DANGLING = 900_000_000


@pytest.fixture(scope="module")
def run(spark, medium, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name in os.listdir(medium):
        if name not in ("packages.parquet", "accessions.parquet"):
            os.symlink(f"{medium}/{name}", root / name)
    source = Tables(spark, medium)
    ids = F.col("identifiers").withField("shelf", F.lit("B7"))
    packages = source.packages.withColumn("identifiers", ids).withColumn("note", F.lit("kept"))
    first = packages.where("identifiers IS NOT NULL").orderBy("identifier").limit(1)
    dangling = first.withColumn("identifier", F.lit("no-such-package")).withColumn("identifiers", F.col("identifiers").withField(
        "archivesspace_archival_object", F.lit(f"/repositories/2/archival_objects/{DANGLING}")))
    packages.unionByName(dangling).write.parquet(str(root / "packages.parquet"))
    source.accessions.withColumn("note", F.lit("kept")).write.parquet(str(root / "accessions.parquet"))
    return IngestRun(Tables(spark, str(root)))


def test_each_new_digital_object_is_in_one_component(run):
    def held(components, column):
        return components.select(F.explode(column).alias("i")).select(F.col("i.digital_object.ref").alias("uri"))

    new = run.digital_objects.select("uri")
    stored = held(run.created_components, "record.instances").union(held(run.updated_components, "instances"))
    counts = new.join(stored.groupBy("uri").count(), "uri", "left")
    assert new.count() > 0 and counts.where("count IS NULL OR count <> 1").isEmpty()
    assert not held(run.created_components, "record.instances").isEmpty()
    assert run.updates_without_target.isEmpty()


def test_new_uris_follow_every_uri_that_is_named(run):
    assert run.archival_object_uris.agg(F.min("uri_n")).first()[0] == DANGLING + 1


def test_undeclared_fields_survive_write_backs(run):
    registry = run.registry_patch
    assert registry.where("patched").count() > 0
    assert registry.where("note IS NULL OR (identifiers IS NOT NULL AND identifiers.shelf IS NULL)").isEmpty()
    assert run.accession_writeback.where("note IS NULL").isEmpty()


def test_invalid_pending_accessions_get_no_group(run):
    invalid = run.accession_state.where("acc_pending AND size(acc_violations) > 0").select("akey")
    assert not invalid.isEmpty()
    assert run.group_records.join(invalid, "akey").isEmpty()


def test_an_older_version_that_arrives_later_is_skipped(spark, small, tmp_path):
    out = str(tmp_path / "out")
    latest = Tables(spark, small).packages.where("identifiers.archivematica_uuid IS NOT NULL").orderBy("identifier").limit(1)
    latest = latest.withColumn("modified_time", F.lit("2023-06-02T00:00:00+00:00"))
    older = latest.withColumn("modified_time", F.lit("2023-06-01T00:00:00+00:00")).withColumn("identifiers", F.lit(None).cast(
        latest.schema["identifiers"].dataType))
    process_packages(latest, 0, small, out, DEFAULT)
    before = read_stream_outcomes(spark, out).collect()
    process_packages(older, 1, small, out, DEFAULT)
    assert len(before) == 1 and read_stream_outcomes(spark, out).collect() == before
