"""Schema validation of pending source records and the controlled-vocabulary audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivum.functions.dates import fails_date_test
from archivum.functions.rights import has_bad_rights, normalize_open_dates
from archivum.functions.text import is_pending, parse_payload_oxum
from archivum.operators.registry import distinct_transfers

# Creator types the source schema accepts, compared exactly.
CREATOR_TYPES = ("person", "organization", "family")

ACCESSION_REQUIRED = ("title", "organization", "creators", "language", "accession_date", "start_date",
                      "end_date", "extent_files", "extent_size", "description", "access_restrictions",
                      "use_restrictions", "resource", "acquisition_type")
ACCESSION_DATES = ("accession_date", "start_date", "end_date")
TRANSFER_REQUIRED = ("title", "source_organization", "record_creators", "internal_sender_description",
                     "date_start", "date_end", "language", "payload_oxum")
TRANSFER_DATES = ("date_start", "date_end")


def valid_creator_type(t: Column) -> Column:
    return F.coalesce(t.isin(*CREATOR_TYPES), F.lit(False))


def _bad_creators(creators: Column) -> Column:
    return F.coalesce(F.exists(creators, lambda c: c.isNull() | c["name"].isNull() | ~valid_creator_type(c["type"])),
                      F.lit(False))


def _violations(record: dict[str, Column], required, dates, creators: Column, rights: Column) -> Column:
    codes = [F.when(record[f].isNull(), F.lit(f"missing:{f}")) for f in required]
    codes += [F.when(fails_date_test(record[f]), F.lit(f"bad_date:{f}")) for f in dates]
    codes.append(F.when(_bad_creators(creators), F.lit("bad_creator")))
    codes.append(F.when(has_bad_rights(normalize_open_dates(rights)), F.lit("bad_rights")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))


def accession_violations(prefix: str = "") -> Column:
    """Sorted distinct violation codes of an accession (columns optionally under a struct prefix)."""
    col = (lambda n: F.col(f"{prefix}{n}"))
    record = {f: col(f) for f in ACCESSION_REQUIRED}
    return _violations(record, ACCESSION_REQUIRED, ACCESSION_DATES, col("creators"), col("rights_statements"))


def transfer_violations(prefix: str = "") -> Column:
    col = (lambda n: F.col(f"{prefix}{n}"))
    record = {f: col(f"metadata.{f}") for f in TRANSFER_REQUIRED}
    return _violations(record, TRANSFER_REQUIRED, TRANSFER_DATES, col("metadata.record_creators"),
                       col("rights_statements"))


def component_problems() -> Column:
    """Why a transfer can't become a component: its violations, an unreadable payload, no language."""
    return F.array_compact(F.concat(transfer_violations(), F.array(
        F.when(parse_payload_oxum(F.col("metadata.payload_oxum"))["error"], F.lit("bad_payload_oxum")),
        F.when(F.size(F.coalesce(F.col("metadata.language"), F.array())) == 0, F.lit("empty_language")))))


def validate_records(accessions: DataFrame, transfers: DataFrame) -> DataFrame:
    acc = (accessions.where(is_pending(F.col("archivesspace_identifier")))
           .select(F.lit("accession").alias("kind"), "url", accession_violations().alias("violations")))
    tr = (distinct_transfers(transfers).where(is_pending(F.col("archivesspace_identifier")))
          .select(F.lit("component").alias("kind"), "url", transfer_violations().alias("violations")))
    return acc.unionByName(tr)


def audit_vocabularies(transfers: DataFrame, accessions: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Creator types outside the ``creator_type`` vocabulary (case-sensitive); report only.

    The vocabulary is a fixed configuration table, joined after the values are reduced to distinct
    (value, record) pairs, so nothing large is ever moved for it.
    """
    t = distinct_transfers(transfers, ["metadata.record_creators"]).select("url", F.explode("metadata.record_creators").alias("c"))
    a = accessions.select("url", F.explode("creators").alias("c"))
    values = t.unionByName(a).select("url", F.col("c.type").alias("value"))
    per_record = values.groupBy("value", "url").agg(F.count(F.lit(1)).alias("n"))
    codes = (vocabularies.where(F.col("name") == "creator_type")
             .select(F.col("code").alias("value")).distinct())
    outside = per_record.join(codes, per_record["value"].eqNullSafe(codes["value"]), "left_anti")
    return (outside.groupBy("value")
            .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("records"))
            .select(F.lit("creator_type").alias("vocabulary"), "value", "occurrences", "records"))
