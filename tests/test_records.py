"""A whole run over a handful of rows built here, checked record by record.

All names, URLs and identifiers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from archivum import schemas
from archivum.functions.public_id import ALPHABET
from archivum.plans.ingest import IngestRun
from archivum.sources.tables import Tables

UTC = dt.timezone.utc
ACC_URL = "https://deposit.example.org/api/accessions/1/"
T1_URL = "https://deposit.example.org/api/transfers/11/"
T2_URL = "https://deposit.example.org/api/transfers/12/"
COMP = "/repositories/2/archival_objects/50"


def rights(end="2010-01-01", act_end="open", basis="Copyright", jurisdiction="us", note=None):
    act = ("publish", "allow", "2000-01-01", act_end, note)
    return [(basis, "2000-01-01", end, "2000-01-02", None, "copyrighted", None, None, None, jurisdiction, [act])]


def metadata(title, oxum, langs, creators):
    return (title, "Acme Archive", creators, "Sender note", "2000-05-03", "2000-05-03", "textual", langs, oxum,
            "2001-01-01")


def identifiers(pkg=None, uuid=None, component=None, dos=None):
    return (pkg, uuid, None, None, None, None, component, dos)


def ts(s):
    return dt.datetime.fromisoformat(s).astimezone(UTC)


@pytest.fixture(scope="module")
def run(spark):
    root = tempfile.mkdtemp(prefix="archivum-test-tables-")
    rows = {
        "packages": [
            ("P1", "aurora", "Letters", "/orgs/1", None, "2020-01-01T00:00:00+00:00", "2020-01-02T00:00:00+00:00",
             identifiers(pkg="https://deposit.example.org/api/transfers/11", uuid="U1")),
            ("P2", "aurora", "Broken", "/orgs/1", None, "2020-01-01T00:00:00-05:00", "2020-01-02T00:00:00+00:00",
             identifiers(pkg=T2_URL + "?format=json", uuid="U2")),
            ("P3", "digitization", "Scans", "/orgs/2", rights(), "2020-03-01T00:00:00+00:00",
             "2020-03-02T00:00:00+00:00", identifiers(uuid="U3", component=COMP)),
        ],
        "transfers": [
            (T1_URL, "http://DEPOSIT.example.org/api/accessions/1?format=json", "P1", "aurora", 20,
             metadata("Letters", "429107.7", ["eng", "fre"], [("Ann Lee Park", "person")]), rights(),
             None, None, "2020-01-01T00:00:00+00:00", "2020-01-01T00:00:00+00:00", "bag", "1"),
            (T2_URL, ACC_URL, "P2", "aurora", 20, metadata("Broken", "12", ["eng"], []), rights(),
             "", None, "2020-01-01T00:00:00+00:00", "2020-01-01T00:00:00+00:00", "bag", "1"),
        ],
        "accessions": [
            (ACC_URL, "Family papers", "Acme Archive", [("Doe, Jane", "person"), ("Smith family", "family")],
             rights(end="Open", basis="Other", jurisdiction=""), "eng", "2019:001", "2000-01-01T00:00:00-05:00",
             "2000-05-13T22:00:00-04:00", "2002-06-21T10:00:00+00:00", 3, 2048, "Scope text", "Access text", "",
             "/repositories/2/resources/1", "donation", "Appraisal text", 10, None, None,
             "2019-01-01T00:00:00+00:00", "2019-01-01T00:00:00+00:00"),
        ],
        "catalog_agents": [
            ("/agents/people/4", "person", "Doe, Jane", ts("2020-01-01T00:00:00+00:00"), True),
            ("/agents/corporate_entities/7", "organization", "Acme Archive", ts("2024-01-31T23:58:00+00:00"), False),
            ("/agents/families/2", "family", "Smith family", ts("2020-01-01T00:00:00+00:00"), False),
        ],
        "catalog_accessions": [
            ("/repositories/2/accessions/5", "2024-007", "a", ts("2024-01-01T00:00:00+00:00")),
            ("/repositories/2/accessions/9", "2023-100", "b", ts("2023-01-01T00:00:00+00:00")),
            ("/repositories/2/accessions/3", "2024-0012", "c", ts("2024-01-01T00:00:00+00:00")),
        ],
        "catalog_components": [
            (COMP, "Scans", "Display 50", "file", ts("2020-01-01T00:00:00+00:00"), "ref50", 4, False, None,
             "/repositories/2/resources/1", None,
             [("digital_object", "instance", ("/repositories/2/digital_objects/40",))]),
        ],
        "stored_packages": [
            ("U1", "https://storage.example.org/U1/", "AIP", None, ts("2020-01-01T00:00:00+00:00")),
            ("U3", "https://storage.example.org/U3/", "AIP", None, ts("2020-01-01T00:00:00+00:00")),
        ],
        "staged_objects": [("deposits/P1.tar.gz", "ingest-staging", 1, ts("2020-01-01T00:00:00+00:00"))],
        "origin_paths": [("AURORA_TRANSFER_SOURCE_PATH", "deposits"), ("DIGITIZATION_TRANSFER_SOURCE_PATH", "")],
        "vocabularies": [("creator_type", "person")],
        "notifications": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return IngestRun(Tables(spark, root))


def test_outcomes(run):
    got = {r["package_id"]: (r["outcome"], r["stage"], r["is_deposit"], r["component_uri"])
           for r in run.outcomes.collect()}
    assert got == {
        "P1": ("SUCCESS", None, True, "/repositories/2/archival_objects/52"),
        "P2": ("FAILURE", "component", True, None),
        "P3": ("SUCCESS", None, False, COMP),
    }


def test_accession_record(run):
    r = run.accession_records.first()["record"]
    assert (r["uri"], r["id_0"], r["id_1"], r["title"]) == ("/repositories/2/accessions/10", "2024", "013",
                                                             "Family papers")
    d = r["dates"][0]
    assert (d["date_type"], d["expression"], d["begin"], d["end"], d["label"]) == \
        ("inclusive", "2000 May 13 - 2002 June 21", "2000-05-13", "2002-06-21", "creation")
    assert [(e["number"], e["extent_type"]) for e in r["extents"]] == [("2048", "bytes"), ("3", "files")]
    assert [a["ref"] for a in r["linked_agents"]] == ["/agents/people/4", "/agents/families/3",
                                                      "/agents/corporate_entities/7"]
    assert r["external_ids"][0]["external_id"] == ACC_URL and r["general_note"] is None
    st = r["rights_statements"][0]
    assert (st["rights_type"], st["jurisdiction"], st["end_date"]) == ("other", None, None)
    assert r["related_resources"][0]["ref"] == "/repositories/2/resources/1"


def test_group_record_takes_package_rights(run):
    r = run.group_records.first()["record"]
    assert (r["uri"], r["level"], r["parent"]) == ("/repositories/2/archival_objects/51", "recordgrp", None)
    assert [n["type"] for n in r["notes"]] == ["accessrestrict", "scopecontent", "general_note"]
    st = r["rights_statements"][0]
    assert (st["rights_type"], st["jurisdiction"]) == ("copyright", "US")
    assert st["acts"][0]["end_date"] is None


def test_component_record(run):
    r = run.component_records.first()["record"]
    assert (r["uri"], r["title"], r["level"], r["language"]) == ("/repositories/2/archival_objects/52", "Letters",
                                                                 "file", "mul")
    assert r["parent"]["ref"] == "/repositories/2/archival_objects/51"
    assert (r["dates"][0]["date_type"], r["dates"][0]["expression"]) == ("single", "2000 May  3")
    assert [e["number"] for e in r["extents"]] == ["429107", "7"]
    assert [(e["external_id"], e["source"]) for e in r["external_ids"]] == [
        ("U1", "archivematica"), ("https://deposit.example.org/api/transfers/11", "aurora")]
    assert [a["ref"] for a in r["linked_agents"]] == ["/agents/people/5", "/agents/corporate_entities/7"]


def test_new_agents_are_created_once_with_names(run):
    got = {(r["type"], r["name"]): (r["agent_uri"], r["primary_name"], r["rest_of_name"], r["family_name"])
           for r in run.new_agent_records.collect()}
    assert got == {("family", "Smith family"): ("/agents/families/3", None, None, "Smith family"),
                   ("person", "Ann Lee Park"): ("/agents/people/5", "Park", "Ann Lee", None)}


def test_digital_objects_and_file_versions(run):
    import uuid

    n = uuid.uuid5(uuid.NAMESPACE_DNS, COMP).int
    pid = ""
    for _ in range(22):
        n, d = divmod(n, 57)
        pid = ALPHABET[d] + pid
    got = {r["record"]["digital_object_id"]: r["record"] for r in run.digital_object_records.collect()}
    assert got["P1"]["uri"] == "/repositories/2/digital_objects/41" and got["P1"]["title"] == "Letters"
    assert [f["use_statement"] for f in got["P1"]["file_versions"]] == ["aip"]
    p3 = got["P3"]
    assert (p3["uri"], p3["title"], p3["publish"]) == ("/repositories/2/digital_objects/42", "Display 50", True)
    assert [(f["file_uri"], f["use_statement"]) for f in p3["file_versions"]] == [
        ("https://storage.example.org/U3/", "aip"),
        (f"https://images.example.org/iiif/manifests/{pid}", "iiif-manifest"),
        (f"https://images.example.org/pdf/{pid}", "download")]


def test_component_update_appends_instance_and_backfills(run):
    r = run.updated_components.first()
    assert r["uri"] == COMP and r["lock_version"] == 4
    assert [i["digital_object"]["ref"] for i in r["instances"]] == ["/repositories/2/digital_objects/40",
                                                                    "/repositories/2/digital_objects/42"]
    assert r["rights_statements"][0]["rights_type"] == "copyright"


def test_writebacks(run):
    a = run.accession_writeback.first()
    assert (a["accession_written"], a["group_written"], a["accession_number"], a["process_status"],
            a["archivesspace_identifier"], a["archivesspace_group_identifier"]) == \
        (True, True, "2024:013", 30, "/repositories/2/accessions/10", "/repositories/2/archival_objects/51")
    t = {r["url"]: (r["archivesspace_identifier"], r["archivesspace_parent_identifier"], r["process_status"])
         for r in run.transfer_writeback.collect()}
    assert t[T1_URL] == ("/repositories/2/archival_objects/52", "/repositories/2/archival_objects/51", 90)
    assert t[T2_URL] == ("", None, 20)
    reg = {r["identifier"]: r for r in run.registry_patch.collect()}
    ids = reg["P1"]["identifiers"]
    assert (ids["aurora_accession"], ids["archivesspace_accession"], ids["archivesspace_group"],
            ids["archivesspace_archival_object"], ids["archivesspace_digital_objects"]) == \
        (ACC_URL, "/repositories/2/accessions/10", "/repositories/2/archival_objects/51",
         "/repositories/2/archival_objects/52", ["/repositories/2/digital_objects/41"])
    assert reg["P2"]["patched"] is False and reg["P3"]["identifiers"]["archivesspace_digital_objects"] == \
        ["/repositories/2/digital_objects/42"]


def test_events_and_cleanup(run):
    ev = {(r["package_id"], r["seq"]): (r["outcome"], r["dedup_id"]) for r in run.events.collect()}
    assert ev[("P2", 2)] == ("FAILURE", "catalog-ingest-P2-failure")
    assert ev[("P1", 1)] == ("STARTED", "catalog-ingest-P1-start")
    assert len(ev) == 6
    keys = {r["package_id"]: r["key"] for r in run.cleanup.collect()}
    assert keys == {"P1": "deposits/P1.tar.gz", "P2": "deposits/P2.tar.gz", "P3": "P3.tar.gz"}
