"""Turnaround times, restrictions, refreshed components and recovered identifiers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Row

from archivum import schemas
from archivum.operators.messages import ingest_turnaround
from archivum.operators.recovery import lost_identifiers, outdated_components, refresh_components, restore_identifiers
from archivum.operators.reports import restriction_review
from archivum.sources.store import replace_records


def table(spark, name, rows):
    """Rows given as dicts; fields left out are null."""
    def fill(schema, row):
        if row is None or not hasattr(schema, "fields"):
            return row
        return tuple(fill(f.dataType, row.get(f.name)) for f in schema.fields)

    return spark.createDataFrame([fill(schemas.TABLES[name], r) for r in rows], schemas.TABLES[name])


def utc(day, second=0.0, month=1):
    return dt.datetime(2024, month, day, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def test_turnaround_pairs_first_start_with_next_end(spark):
    rows, n = [], 0

    def say(package, outcome, at, dedup=None, service="s"):
        nonlocal n
        n += 1
        rows.append({"message_id": f"m{n:03}", "dedup_id": dedup or f"d{n}", "package_id": package, "service": service, "outcome": outcome, "sent_at": at})

    for i in range(1, 21):
        say(f"p{i}", "STARTED", utc(31, 86399))
        say(f"p{i}", "SUCCESS", utc(31, 86399 + i + 0.25))
    say("early end", "FAILURE", utc(1))
    say("early end", "STARTED", utc(2))
    say("both", "STARTED", utc(2))
    say("both", "STARTED", utc(3))
    say("both", "FAILURE", utc(2, 5))
    say("both", "SUCCESS", utc(2, 5))
    say("failed", "STARTED", utc(1, 0, 2))
    say("failed", "FAILURE", utc(1, 9, 2), dedup="again")
    say("failed", "FAILURE", utc(1, 4, 2), dedup="again")
    say("failed", "CANCELLED", utc(1, 1, 2))
    found = sorted(tuple(r) for r in ingest_turnaround(table(spark, "notifications", rows)).select(
        "service", "month", "outcome", "packages", "median_seconds", "p95_seconds", "max_seconds").collect())
    assert found == [("s", dt.date(2024, 1, 1), "SUCCESS", 21, 10.25, 19.25, 20.25),
                     ("s", dt.date(2024, 2, 1), "FAILURE", 1, 4.0, 4.0, 4.0)]


def act(name, limit, end):
    return Row(act=name, grant_restriction=limit, start_date=None, end_date=end, granted_note=None)


def rights(*acts, basis="Copyright"):
    return Row(**{f.name: {"rights_basis": basis, "rights_granted": list(acts)}.get(f.name) for f in schemas.RIGHTS})


def test_restrictions_state_what_needs_a_person(spark):
    statements = [rights(act("publish", "disallow", "2030-01-01T00:00:00Z"), act("publish", "conditional", "2020-01-01"),
                         act("read", "disallow", "open"), act("copy", "disallow", "Open"), act("copy", "disallow", None)),
                  rights(act("lend", "conditional", "2024-01-31"), act("lend", "allow", None), act(None, "disallow", None), act("keep", "Disallow", None))]
    packages = table(spark, "packages", [
        {"identifier": "scan", "modified_time": "2024-01-01T00:00:00Z", "rights_statements": statements},
        {"identifier": "scan", "modified_time": "2023-01-01T00:00:00Z", "rights_statements": [rights(act("old", "disallow", None))]},
        {"identifier": "deposit", "origin": "aurora", "modified_time": "2024-01-01T00:00:00Z", "rights_statements": statements,
         "identifiers": {"aurora_package": "http://a/api/transfers/1/"}},
        {"identifier": "no transfer", "origin": "aurora", "modified_time": "2024-01-01T00:00:00Z", "rights_statements": statements}])
    transfers = table(spark, "transfers", [{"url": "http://b/api/transfers/1", "modified_time": "2024-01-01T00:00:00Z",
                                            "rights_statements": [rights(act("read", "disallow", "2024-02-01"))]}])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in restriction_review(packages, transfers, "2024-02-01T00:00:00Z").collect()}
    assert found == {("scan", "publish"): (2, "in_force", dt.date(2030, 1, 1)), ("scan", "read"): (1, "open_ended", None),
                     ("scan", "copy"): (2, "unreadable", None), ("scan", "lend"): (1, "lapsed", dt.date(2024, 1, 31)),
                     ("deposit", "read"): (1, "in_force", dt.date(2024, 2, 1))}


def test_components_follow_corrected_transfers_once(spark):
    good = {"title": "New", "source_organization": "o", "record_creators": [], "internal_sender_description": "d",
            "date_start": "2020-01-01", "date_end": "2020-01-02", "language": ["eng"], "payload_oxum": "1.1"}

    def transfer(n, uri, day, meta=good, statements=None):
        return {"url": f"http://a/{n}", "archivesspace_identifier": uri, "modified_time": f"2024-01-{day:02}T00:00:00Z", "metadata": meta,
                "rights_statements": statements or []}

    transfers = table(spark, "transfers", [
        transfer(1, "/c/1", 9, {**good, "title": "Older"}), transfer(2, "/c/1", 10), transfer(3, "/c/1", 10, {**good, "title": "Tie"}),
        transfer(4, "/c/2", 10, {**good, "payload_oxum": "1"}), transfer(5, "/c/3", 2), transfer(6, None, 20),
        transfer(7, "/c/4", 10, {**good, "title": "Same"}, [rights(act("read", "allow", "open"))])])
    components = table(spark, "catalog_components", [
        {"uri": f"/c/{i}", "title": t, "display_string": t, "level": "file", "system_mtime": utc(5)}
        for i, t in enumerate(["Old", "Kept", "Fresh", "Same"], 1)])
    outdated = outdated_components(components, transfers)
    report = {tuple(r)[0]: tuple(r)[1:] for r in outdated.drop("new_rights").collect()}
    assert report == {"/c/1": ("http://a/2", True, "New", True, False), "/c/2": ("http://a/4", False, "Kept", False, False),
                      "/c/4": ("http://a/7", True, "Same", False, True)}
    refreshed, _ = replace_records(components, refresh_components(components, outdated), "uri")
    assert {r.uri: (r.display_string, r.level) for r in refreshed.collect()} == {
        "/c/1": ("New", "file"), "/c/2": ("Kept", "file"), "/c/3": ("Fresh", "file"), "/c/4": ("Same", "file")}
    again = outdated_components(refreshed, transfers)
    assert again.count() == 3 and again.where("title_changed OR rights_changed").isEmpty()


def test_lost_identifiers_come_back_from_messages(spark):
    def told(n, package, body, second=0, **other):
        return {"message_id": f"m{n}", "package_id": package, "service": "catalog-ingest", "outcome": "SUCCESS", "sent_at": utc(1, second),
                "body": body if isinstance(body, str) else json.dumps({"identifiers": body}), **other}

    objects = "archivesspace_digital_objects"
    notifications = table(spark, "notifications", [
        told(1, "a", {"archivesspace_group": "/old"}), told(3, "a", {"archivesspace_group": "/tie"}, 5),
        told(2, "a", {"archivesspace_group": "/g", "archivesspace_accession": "/other", "aurora_package": 7, "archivesspace_resource": "",
                      objects: ["/d/3", "/d/1", "", 5, "/d/2", "/d/3"], "unknown": "x"}, 5),
        told(4, "a", {"archivesspace_group": "/failed"}, 9, outcome="FAILURE"), told(5, "a", "not a record", 9), told(6, "a", '{"identifiers": []}', 9),
        told(7, "b", {"archivematica_uuid": "u", objects: "/d/9"}), told(8, "gone", {"archivematica_uuid": "u"})])
    packages = table(spark, "packages", [
        {"identifier": "a", "title": "kept", "modified_time": "2024-01-02T00:00:00Z",
         "identifiers": {"archivesspace_group": "", "archivesspace_accession": "/mine", objects: ["/d/1"]}},
        {"identifier": "a", "modified_time": "2024-01-01T00:00:00Z"}, {"identifier": "b", "modified_time": "2024-01-01T00:00:00Z"}])
    lost = lost_identifiers(packages, notifications, "catalog-ingest")
    assert {r.identifier: [tuple(e) for e in r.lost] for r in lost.collect()} == {
        "a": [("archivesspace_group", "/g"), (objects, "/d/3"), (objects, "/d/2")], "b": [("archivematica_uuid", "u")]}
    restored = restore_identifiers(packages, lost)
    a, b = sorted(restored.collect(), key=lambda r: r.identifier)
    assert (a.title, a.identifiers.archivesspace_accession, a.identifiers[objects]) == ("kept", "/mine", ["/d/1", "/d/3", "/d/2"])
    assert b.identifiers.archivematica_uuid == "u" and b.identifiers[objects] is None
    assert lost_identifiers(restored, notifications, "catalog-ingest").isEmpty()
