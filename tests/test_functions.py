"""Column expressions on rows built by the tests, including odd and malformed values."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from archivum.functions import dates as D
from archivum.functions import notes as N
from archivum.functions import rights as R
from archivum.functions import text as T
from archivum.functions.public_id import ALPHABET, public_id


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_describe_dates_examples(spark):
    rows = [("2000-05-14", "2002-06-22"), ("2000-05-03", "2000-05-03"), ("2000-05-03", "1999-01-01"),
            ("2001-02-30", "2002-01-01"), (None, "2002-01-01"), ("2005-06", "2006-01-01")]
    out = spark.createDataFrame(rows, "s string, e string").select(
        D.describe_dates_of_texts(F.col("s"), F.col("e")).alias("d")).collect()
    d = [r["d"] for r in out]
    assert (d[0]["date_type"], d[0]["expression"], d[0]["begin"], d[0]["end"]) == \
        ("inclusive", "2000 May 14 - 2002 June 22", "2000-05-14", "2002-06-22")
    assert (d[1]["date_type"], d[1]["expression"], d[1]["end"]) == ("single", "2000 May  3", None)
    assert d[2]["date_type"] == "single" and d[2]["begin"] == "2000-05-03"
    assert d[0]["label"] == "creation"
    for bad in d[3:]:
        assert bad["date_type"] is None and bad["expression"] is None


def test_instants_compare_with_offsets_and_print_own_day(spark):
    # An evening time at -04:00 is the next day in UTC; the printed day is the text's own.
    rows = [("2000-05-13T22:00:00-04:00", "2000-05-14T01:00:00+00:00")]
    d = spark.createDataFrame(rows, "s string, e string").select(
        D.describe_dates_of_instants(F.col("s"), F.col("e")).alias("d")).first()["d"]
    assert d["date_type"] == "single" and d["expression"] == "2000 May 13"


def test_split_person_names(spark):
    names = ["Doe, Jane", "Ludwig van Beethoven", "King, Martin Luther, Jr.", "Doe,Jane", "Ann Lee Park",
             "Trailing ", "Plato", None]
    got = one(spark, T.split_person_name(F.col("n")), [(n,) for n in names], "n string")
    pairs = [None if g is None else (g["primary_name"], g["rest_of_name"]) for g in got]
    assert pairs == [("Doe", "Jane"), ("Beethoven", "Ludwig van"), ("King, Martin Luther", "Jr."),
                     ("Doe,Jane", ""), ("Park", "Ann Lee"), ("", "Trailing"), ("Plato", ""), None]


def test_canonical_keys(spark):
    urls = ["https://example.org/accessions/1", "https://EXAMPLE.org/api/transfers/1631/?format=json",
            "http://old.example.net/api/Transfers/7//", "https://example.org", "plain", None, "/a/b?x=/c/d"]
    got = one(spark, T.canonical_key(F.col("u")), [(u,) for u in urls], "u string")
    assert got == ["/accessions/1/", "/transfers/1631/", "/Transfers/7/", None, None, None, "/a/b/"]


def test_payload_oxum_and_accession_numbers(spark):
    ox = one(spark, T.parse_payload_oxum(F.col("v")), [(v,) for v in ["429107.7", "12", "1.2.3", "", "12.", None]],
             "v string")
    assert [(o["bytes"], o["files"], o["error"]) for o in ox] == [
        ("429107", "7", False), (None, None, True), (None, None, True), (None, None, True), ("12", "", False),
        (None, None, True)]
    nums = one(spark, T.split_accession_number(F.col("v")), [(v,) for v in ["2024:007", "2024", "a:b:c"]],
               "v string")
    assert [(n["id_0"], n["id_1"], n["error"]) for n in nums] == [("2024", "007", False), (None, None, True),
                                                                  (None, None, True)]


def test_public_id_matches_known_value_and_python_uuid5(spark):
    uris = ["/repositories/2/archival_objects/12345", "/repositories/2/archival_objects/1", "x", "ä/ü"]
    got = one(spark, public_id(F.col("u")), [(u,) for u in uris], "u string")
    assert got[0] == "C24WFRMrV9mSi9NcfXRo3x"

    def brute(u: str) -> str:
        n = uuid.uuid5(uuid.NAMESPACE_DNS, u).int
        digits = ""
        for _ in range(22):
            n, r = divmod(n, 57)
            digits = ALPHABET[r] + digits
        return digits

    assert got == [brute(u) for u in uris]


def test_open_dates_statements_any_case_acts_lower_only(spark):
    schema = ("r array<struct<rights_basis:string,start_date:string,end_date:string,determination_date:string,"
              "basis_note:string,copyright_status:string,terms:string,statute_citation:string,other_basis:string,"
              "jurisdiction:string,rights_granted:array<struct<act:string,grant_restriction:string,"
              "start_date:string,end_date:string,granted_note:string>>>>")
    act = lambda end: ("publish", "allow", "2000-01-01", end, None)
    st = lambda end, acts: ("copyright", "2000-01-01", end, None, None, None, None, None, None, "us", acts)
    rows = [([st("open", [act("open"), act("Open")]), st("OPEN", None), st(" open", [])],)]
    r = spark.createDataFrame(rows, schema).select(R.normalize_open_dates(F.col("r")).alias("n")).first()["n"]
    assert [s["end_date"] for s in r] == [None, None, " open"]
    assert [a["end_date"] for a in r[0]["rights_granted"]] == [None, "Open"]
    assert r[1]["rights_granted"] is None
    bad = spark.createDataFrame(rows, schema).select(
        R.has_bad_rights(R.normalize_open_dates(F.col("r")))).first()[0]
    assert bad is True  # the act ending 'Open' is not a date; the null act list is bad too
    mapped = spark.createDataFrame(rows, schema).select(R.map_rights_statements(F.col("r")).alias("m")).first()["m"]
    assert mapped[0]["jurisdiction"] == "US" and mapped[0]["notes"][0]["content"] == [None]
    assert mapped[0]["acts"][0]["notes"] == []


def test_languages_extents_and_notes(spark):
    langs = one(spark, N.language_code(F.col("l")), [(["eng"],), (["eng", "eng"],), ([],), (None,)], "l array<string>")
    assert langs == ["eng", "mul", None, None]
    e = spark.createDataFrame([(10, None)], "b bigint, f bigint").select(N.extents(F.col("b"), F.col("f"))).first()[0]
    assert [(x["number"], x["extent_type"], x["portion"]) for x in e] == [("10", "bytes", "whole"),
                                                                          (None, "files", "whole")]
    notes = spark.createDataFrame([("a", "", " ", None)], "a string, b string, c string, d string").select(
        N.multipart_notes([("accessrestrict", F.col("a")), ("userestrict", F.col("b")),
                           ("scopecontent", F.col("c")), ("general_note", F.col("d"))])).first()[0]
    assert [n["type"] for n in notes] == ["accessrestrict", "scopecontent"]
    assert notes[0]["subnotes"][0]["content"] == "a" and notes[0]["content"] is None
