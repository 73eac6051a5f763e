"""A run that was stopped is continued from its folder."""

from __future__ import annotations

import dataclasses
import json

import pytest
from pyspark.sql import functions as F
from archivum.sources.store import read_committed

SHARED = {"current", "enriched", "accession_state", "numbered_accessions"}


def test_no_stage_table_holds_whole_records(spark, small):
    from archivum.plans.ingest import IngestRun
    from archivum.sources.tables import Tables

    run = IngestRun(Tables(spark, small))
    for stage in (run.current, run.enriched, run.accession_state, run.deposit_stages, run.stages, run.digital_objects):
        text = stage.schema.simpleString()
        assert not any(wide in text for wide in ("description", "metadata", "rights_granted", "record_creators"))


def test_success_events_hold_the_patched_registry_record(spark, small):
    from archivum.plans.ingest import IngestRun
    from archivum.sources.tables import Tables

    class WithNote(Tables):
        @property
        def packages(self):
            return super().packages.withColumn("note", F.lit("kept"))

    run = IngestRun(WithNote(spark, small))
    records = {r.identifier: r.asDict(True) for r in run.registry_patch.where("patched").drop("patched").collect()}
    bodies = {r.package_id: json.loads(r.body) for r in run.events.where("outcome = 'SUCCESS'").collect()}
    assert records and bodies == records
