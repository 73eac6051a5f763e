"""Jobs that people review before or after a run, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from archivum.operators.near_names import near_matches
from archivum.operators.reports import accession_extent_check, retry_plan
from archivum.plans import jobs
from archivum.sources.tables import Tables


def form(name):
    def inside(c):
        return unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"

    words = "".join(c if inside(c) else " " for c in name or "").split(" ")
    return " ".join(sorted(w.lower() for w in words if w))


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_matches_equal_comparing_all_names(spark):
    rng = random.Random(5)
    parts = ["Ann", "ann", "Anna", "Lee", "Lé", "Le", "O'Neil", "Jr.", "2", "12", "😀", "--", "Société", "bo"]
    names = {(rng.choice(["person", "family"]), rng.choice([", ", " ", "  "]).join(rng.sample(parts, rng.randrange(1, 4)))) for _ in range(160)}
    names = sorted(names)
    new = [*names[:60], ("person", None), ("person", "???")]
    catalog = [(kind, name, f"/agents/people/{100 - i}") for i, (kind, name) in enumerate([*names[50:], *names[80:90], ("person", "???")])]
    uris = {}
    for kind, name, uri in catalog:
        uris[kind, name] = min(uris.get((kind, name), uri), uri, key=lambda u: int(u.rpartition("/")[2]))
    wanted = set()
    for kind, name in new:
        for other_kind, other in {*new, *uris}:
            a, b = form(name), form(other)
            if kind == other_kind and a and b and (a == b or one_apart(a, b)) and (other != name or (kind, other) in uris):
                uri = uris.get((kind, other))
                wanted.add((kind, name, other, "words" if a == b else "spelling", uri is not None, uri))
    found = near_matches(spark.createDataFrame(new, "type string, name string"),
                         spark.createDataFrame(catalog, "type string, title string, uri string"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(wanted) > 50 and set(rows) == wanted


def test_extents_are_checked_against_all_payloads(spark):
    accessions = spark.createDataFrame([
        ("http://a/api/accessions/1/", 100, 5), ("http://a/api/accessions/2/", None, 1), ("http://a/api/accessions/3/", 7, 0)],
        "url string, extent_size bigint, extent_files bigint")
    rows = [("http://a/api/transfers/1/", "http://b/api/accessions/1", "2024-01-01T00:00:00Z", "60.2"),
            # The same transfer under another host, changed later.
            ("http://b/api/transfers/1", "http://b/api/accessions/1", "2024-01-02T00:00:00Z", "70.2"),
            ("http://a/api/transfers/2/", "http://a/api/accessions/1/?format=json", "2024-01-01T00:00:00Z", "40.4"),
            ("http://a/api/transfers/3/", "http://a/api/accessions/1/", "2024-01-01T00:00:00Z", "1.2.3"),
            ("http://a/api/transfers/4/", "http://a/api/accessions/2/", "2024-01-01T00:00:00Z", None),
            ("http://a/api/transfers/5/", None, "2024-01-01T00:00:00Z", "9.9")]
    transfers = spark.createDataFrame(rows, "url string, accession string, modified_time string, oxum string").select(
        "url", "accession", "modified_time", F.struct(F.col("oxum").alias("payload_oxum")).alias("metadata"))
    found = {r.url[-2]: tuple(r)[1:] for r in accession_extent_check(accessions, transfers).collect()}
    d = Decimal
    assert found == {"1": (3, 1, d(110), d(6), d(-10), d(-1)), "2": (1, 1, d(0), d(0), None, d(1)), "3": (0, 0, d(0), d(0), d(7), d(0))}


def test_retry_plan_names_stage_and_obstacle(spark):
    late, early = dt.datetime(2024, 1, 31, 23, 30), dt.datetime(2024, 1, 31, 23, 0)
    status = spark.createDataFrame(
        [("gone", "FAILURE", early), ("done", "SUCCESS", early), ("fresh", "STARTED", late), ("stuck", "STARTED", early),
         ("scan", "FAILURE", late), ("lost", "FAILURE", late)], "package_id string, status string, last_sent_at timestamp")
    current = spark.createDataFrame(
        [("stuck", "aurora", (["/d/1"],)), ("scan", None, None), ("lost", "aurora", (None,)), ("fresh", "aurora", None)],
        "identifier string, origin string, identifiers struct<archivesspace_digital_objects: array<string>>")
    quarantine = spark.createDataFrame([("lost", "transfer"), ("scan", "digital_object")], "package_id string, stage string")
    deposits = spark.createDataFrame(
        [("stuck", None, False, True, True), ("lost", "transfer_missing", None, None, None)],
        "identifier string, enrich_error string, acc_pending boolean, grp_pending boolean, transfer_pending boolean")
    found = {r.package_id: tuple(r)[3:] for r in retry_plan(status, current, quarantine, deposits, "2024-02-01T00:00:00Z").collect()}
    assert found == {"gone": ("unknown", "fetch", None, 0), "stuck": ("ready", None, "group", 1),
                     "scan": ("blocked", "digital_object", "digital_object", 0), "lost": ("blocked", "transfer", None, 0)}


def test_each_new_agent_is_caused_once(spark, small):
    links = jobs.agent_link_audit(spark, small).collect()
    caused = [r.agent_uri for r in links if r.caused]
    assert links and len(caused) == len(set(caused)) and set(caused) == {r.agent_uri for r in links}
    existing = {r.uri for r in Tables(spark, small).catalog_agents.select("uri").collect()}
    assert not existing & set(caused)
    assert len({(r.agent_type, r.name) for r in links}) == len(set(caused))
    assert all(re.fullmatch("accession|group|component", r.kind) for r in links)
