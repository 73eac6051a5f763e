"""Catalog notes, extents, languages and external ids as struct expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBNOTE_DDL = "struct<jsonmodel_type:string,publish:boolean,content:string,items:string>"
NOTE_DDL = (f"struct<publish:boolean,jsonmodel_type:string,type:string,label:string,"
            f"subnotes:array<{SUBNOTE_DDL}>,content:array<string>,items:string>")
NOTES_DDL = f"array<{NOTE_DDL}>"


def empty_notes() -> Column:
    return F.array().cast(NOTES_DDL)


def note(jsonmodel_type: str, note_type: str, content: Column) -> Column:
    """A note with list content and no subnotes (rights statement and act notes)."""
    return F.struct(
        F.lit(False).alias("publish"),
        F.lit(jsonmodel_type).alias("jsonmodel_type"),
        F.lit(note_type).alias("type"),
        F.lit(None).cast("string").alias("label"),
        F.array().cast(f"array<{SUBNOTE_DDL}>").alias("subnotes"),
        content.cast("array<string>").alias("content"),
        F.lit(None).cast("string").alias("items"),
    )


def multipart_note(note_type: str, text: Column) -> Column:
    """A ``note_multipart`` holding one ``note_text`` subnote; its own content is null."""
    subnote = F.struct(
        F.lit("note_text").alias("jsonmodel_type"),
        F.lit(False).alias("publish"),
        text.alias("content"),
        F.lit(None).cast("string").alias("items"),
    )
    return F.struct(
        F.lit(False).alias("publish"),
        F.lit("note_multipart").alias("jsonmodel_type"),
        F.lit(note_type).alias("type"),
        F.lit(None).cast("string").alias("label"),
        F.array(subnote).alias("subnotes"),
        F.lit(None).cast("array<string>").alias("content"),
        F.lit(None).cast("string").alias("items"),
    )


def multipart_notes(candidates: list[tuple[str, Column]]) -> Column:
    """Notes for the candidates, in order, whose text is non-null and non-empty."""
    return F.array_compact(F.array(*[
        F.when(F.length(text) > 0, multipart_note(kind, text)) for kind, text in candidates
    ])).cast(NOTES_DDL)


def extents(size_bytes: Column, files: Column) -> Column:
    """Two whole extents, bytes then files, with the numbers as decimal text."""
    def one(number: Column, kind: str) -> Column:
        return F.struct(
            number.cast("string").alias("number"),
            F.lit(None).cast("string").alias("container_summary"),
            F.lit("whole").alias("portion"),
            F.lit(kind).alias("extent_type"),
        )
    return F.array(one(size_bytes, "bytes"), one(files, "files"))


def language_code(codes: Column) -> Column:
    """``mul`` for two or more codes (even equal ones), else the only code; null for none."""
    arr = F.coalesce(codes, F.array().cast("array<string>"))
    return F.when(F.size(arr) > 1, F.lit("mul")).otherwise(F.try_element_at(arr, F.lit(1)))


def lang_materials(codes: Column) -> Column:
    arr = F.coalesce(codes, F.array().cast("array<string>"))
    return F.transform(arr, lambda c: F.struct(F.struct(c.alias("language")).alias("language_and_script")))


def external_id(value: Column, source: str) -> Column:
    return F.struct(value.alias("external_id"), F.lit(source).alias("source"))


def ref(value: Column) -> Column:
    return F.struct(value.alias("ref"))
