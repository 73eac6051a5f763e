"""Jobs see the tables as they are: folders of part files, appended rows, odd values. All rows are made up or repeated."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from archivum.operators.agents import assign_agent_uris
from archivum.operators.numbering import accession_high_water
from archivum.plans import jobs, stream_jobs
from archivum.sources.json_codec import decode_bodies


def test_stream_reads_a_folder_in_any_time_zone(spark, small):
    root = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{small}/notifications.parquet").repartition(3).write.parquet(f"{root}/notifications.parquet")
    expected = {tuple(r) for r in stream_jobs.dedup_events(spark, small).withColumn("sent_at", F.unix_micros("sent_at")).collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = {tuple(r) for r in stream_jobs.dedup_events(spark, root).withColumn("sent_at", F.unix_micros("sent_at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == expected and found


def test_shared_run_follows_its_tables(spark, small):
    root = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(small):
        if name != "packages.parquet":
            os.symlink(f"{small}/{name}", f"{root}/{name}")
    packages = spark.read.parquet(f"{small}/packages.parquet")
    packages.write.parquet(f"{root}/packages.parquet")
    first = jobs.ingest_run(spark, root)
    assert jobs.ingest_run(spark, root) is first
    packages.limit(5).withColumn("identifier", F.concat(F.lit("new-"), "identifier")).write.mode("append").parquet(f"{root}/packages.parquet")
    assert jobs.ingest_run(spark, root) is not first


@pytest.mark.parametrize("body, malformed", [
    ('{"identifier": "a"}', False), ('{"identifier": "a"} junk', True), ('{"identifier": "a"}{"identifier": "b"}', True),
    ('{"identifier": "a"},"end_of_body":1} {', True), ('{"identifier": "a"},"x":1', True), ('{"identifier": "a"},{}', True),
    ('{"identifier": "a"}]', True), (' {"identifier": "a"}\n', False), ("[1]", True), ("", True), ('{"identifier"', True)])
def test_bodies_are_one_object(spark, body, malformed):
    row = decode_bodies(spark.createDataFrame([("m", body)], "message_id string, body string")).first()
    assert (row.malformed, row.identifier, row.raw) == (malformed, None if malformed else "a", body if malformed else None)


@pytest.mark.parametrize("identifiers, mark", [
    (["2024-007", "2024-99999999999"], 7), (["2024-007", "2024-" + "9" * 46], 7), (["2024-99999999999"], 0)])
def test_overlong_accession_number_is_ignored(spark, identifiers, mark):
    row = accession_high_water(spark.createDataFrame([(i,) for i in identifiers], "identifier string")).first()
    assert (row.high_water, row.identifiers) == (mark, len(identifiers))


def test_agent_numbers_do_not_depend_on_empty_names(spark):
    agents = spark.createDataFrame([("/agents/people/4",)], "uri string")
    pairs = spark.createDataFrame([("person", n) for n in ("", "Ada", "Bo")], "type string, name string")
    numbered = [{r.name: r.agent_uri for r in assign_agent_uris(p, agents).collect() if r.name} for p in (pairs, pairs.where("name <> ''"))]
    assert numbered[0] == numbered[1] == {"Ada": "/agents/people/5", "Bo": "/agents/people/6"}
