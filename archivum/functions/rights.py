"""Rights statements: open end dates, validation rule, and the mapping to catalog rights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from archivum.functions.dates import exact_date, fails_date_test
from archivum.functions.text import blank_to_null
from archivum.functions.notes import empty_notes, note


def _rights(arr: Column) -> Column:
    """A null list of statements counts as empty."""
    return F.coalesce(arr, F.array())


def normalize_open_dates(statements: Column) -> Column:
    """Clear open-ended end dates: ``open`` in any case on statements, lower case only on acts.

    Start dates are untouched; null lists stay null, and so does a null ``rights_granted``.
    """
    def act(a: Column) -> Column:
        return a.withField("end_date", F.when(a["end_date"] == F.lit("open"), F.lit(None).cast("string"))
                           .otherwise(a["end_date"]))

    def statement(s: Column) -> Column:
        end = F.when(F.lower(s["end_date"]) == F.lit("open"), F.lit(None).cast("string")).otherwise(s["end_date"])
        return s.withField("end_date", end).withField("rights_granted", F.transform(s["rights_granted"], act))

    return F.transform(statements, statement)


def has_bad_rights(normalized: Column) -> Column:
    """True when any statement (after open-date clearing) cannot be mapped.

    A statement needs a basis and a list of granted acts; an act needs an act and a restriction; every
    non-null date must hold a real ``yyyy-MM-dd`` date.
    """
    def bad_act(a: Column) -> Column:
        return (a.isNull() | a["act"].isNull() | a["grant_restriction"].isNull()
                | fails_date_test(a["start_date"]) | fails_date_test(a["end_date"]))

    def bad_statement(s: Column) -> Column:
        return (s.isNull() | s["rights_basis"].isNull() | s["rights_granted"].isNull()
                | fails_date_test(s["start_date"]) | fails_date_test(s["end_date"])
                | fails_date_test(s["determination_date"])
                | F.coalesce(F.exists(s["rights_granted"], bad_act), F.lit(False)))

    return F.coalesce(F.exists(_rights(normalized), bad_statement), F.lit(False))


def map_act(a: Column) -> Column:
    """Source act -> catalog rights act, with a note only for a non-empty granted note."""
    has_note = F.length(a["granted_note"]) > 0
    act_note = note("note_rights_statement_act", "additional_information", F.array(a["granted_note"]))
    return F.struct(
        a["act"].alias("act_type"),
        exact_date(a["start_date"]).alias("start_date"),
        exact_date(a["end_date"]).alias("end_date"),
        a["grant_restriction"].alias("restriction"),
        F.when(F.coalesce(has_note, F.lit(False)), F.array(act_note)).otherwise(empty_notes())
        .alias("notes"),
    )


def map_statement(s: Column) -> Column:
    """Source statement -> catalog rights statement (always one type note, ``[null]`` without text)."""
    return F.struct(
        exact_date(s["determination_date"]).alias("determination_date"),
        blank_to_null(F.lower(s["rights_basis"])).alias("rights_type"),
        exact_date(s["start_date"]).alias("start_date"),
        exact_date(s["end_date"]).alias("end_date"),
        s["copyright_status"].alias("status"),
        blank_to_null(F.lower(s["other_basis"])).alias("other_rights_basis"),
        blank_to_null(F.upper(s["jurisdiction"])).alias("jurisdiction"),
        s["terms"].alias("license_terms"),
        s["statute_citation"].alias("statute_citation"),
        F.array(note("note_rights_statement", "type_note", F.array(s["basis_note"]))).alias("notes"),
        F.transform(_rights(s["rights_granted"]), map_act).alias("acts"),
    )


def map_rights_statements(statements: Column) -> Column:
    """Normalize open dates, then map every statement; a null list maps to an empty one."""
    return F.transform(_rights(normalize_open_dates(statements)), map_statement)


def catalog_rights(mapped: Column) -> Column:
    """Mapped rights in the narrower shape that components in the catalog table have."""
    return F.transform(mapped, lambda r: F.struct(
        r["rights_type"].alias("rights_type"), r["start_date"].alias("start_date"),
        r["end_date"].alias("end_date"), r["status"].alias("status"), r["jurisdiction"].alias("jurisdiction"),
        F.transform(r["acts"], lambda a: F.struct(
            a["act_type"].alias("act_type"), a["restriction"].alias("restriction"),
            a["start_date"].alias("start_date"), a["end_date"].alias("end_date"))).alias("acts")))


def restricted_acts(statements: Column) -> Column:
    """Acts that are disallowed or allowed on conditions only, as (``act``, ``end_date``), open end dates cleared."""
    acts = F.flatten(F.transform(_rights(normalize_open_dates(statements)), lambda s: _rights(s["rights_granted"])))
    limited = F.filter(acts, lambda a: a["act"].isNotNull() & a["grant_restriction"].isin("disallow", "conditional"))
    return F.transform(limited, lambda a: F.struct(a["act"].alias("act"), a["end_date"].alias("end_date")))


def statement_count(statements: Column) -> Column:
    return F.size(_rights(statements))
