"""Each job equals its reference SQL (DuckDB) over the same tables, on ordinary and odd data."""

from __future__ import annotations

import pytest

from archivum.plans import io_jobs, jobs, reference_sql, stream_jobs
from compare import diff, duck_connection, duck_rows, spark_rows

JOBS = {
    "split_accession_numbers": jobs.split_accession_numbers,
    "canonicalize_urls": jobs.canonicalize_urls,
    "accession_high_water": jobs.accession_high_water,
    "route_by_origin": jobs.route_by_origin,
    "split_pending": jobs.split_pending,
    "read_storage": jobs.read_storage,
    "read_catalog": jobs.read_catalog,
    "storage_orphans": jobs.storage_orphans,
    "cleanup_manifest": jobs.cleanup_manifest,
    "staging_leftovers": jobs.staging_leftovers,
    "stalled_packages": jobs.stalled_packages,
    "failure_summary": jobs.failure_summary,
    "notification_volume_hourly": stream_jobs.notification_volume_hourly,
    "package_status_report": stream_jobs.package_status_report,
    "resubmission_report": jobs.resubmission_report,
    "read_packages": jobs.read_packages,
    "read_deposits": jobs.read_deposits,
    "describe_dates": jobs.describe_dates,
    "parse_payload_oxum": jobs.parse_payload_oxum,
    "build_languages": jobs.build_languages,
    "build_extents": jobs.build_extents,
    "split_person_names": jobs.split_person_names,
    "duplicate_agents_report": jobs.duplicate_agents_report,
    "agent_mentions": jobs.agent_mentions,
    "resolve_agents": jobs.resolve_agents,
    "new_agents": jobs.new_agents,
    "build_agents": jobs.build_agents,
    "assign_uris": jobs.assign_uris,
    "audit_vocabularies": jobs.audit_vocabularies,
    "join_stored_objects": jobs.join_stored_objects,
    "enrich_packages": jobs.enrich_packages,
    "reference_audit": jobs.reference_audit,
    "deposit_component_preview": jobs.deposit_component_preview,
    "backfill_rights": jobs.backfill_rights,
    "attach_instances": jobs.attach_instances,
    "build_external_ids": jobs.build_external_ids,
    "build_notes": jobs.build_notes,
    "mint_public_ids": jobs.mint_public_ids,
    "build_file_versions": jobs.build_file_versions,
    "validate_records": jobs.validate_records,
    "normalize_open_dates": jobs.normalize_open_dates,
    "map_rights_statements": jobs.map_rights_statements,
    "map_rights_acts": jobs.map_rights_acts,
    "decode_records": io_jobs.decode_records,
    "rights_divergence": jobs.rights_divergence,
    "first_package_per_accession": jobs.first_package_per_accession,
    "assign_accession_numbers": jobs.assign_accession_numbers,
    "accession_numbering_run": jobs.accession_numbering_run,
    "merge_identifiers": jobs.merge_identifiers,
    "patch_records": io_jobs.patch_records,
    "replace_records": io_jobs.replace_records,
    "dedup_events": stream_jobs.dedup_events,
    "ingest_turnaround": jobs.ingest_turnaround,
    "restriction_review": jobs.restriction_review,
}


def test_every_reference_statement_has_a_job():
    assert set(reference_sql.ALL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_job_equals_reference_sql(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    df = JOBS[name](spark, root)
    got = spark_rows(df)
    want = duck_rows(duck_connection(root), reference_sql.ALL[name], df.columns)
    assert got == want, diff(got, want)
