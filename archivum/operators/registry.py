"""Current registry records, deposit-system lookups by canonical URL, and package routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivum.functions.dates import instant
from archivum.functions.text import canonical_key, is_pending

DEPOSIT_ORIGIN = "aurora"
PUBLISHED_ORIGIN = "digitization"


def is_deposit(origin: Column) -> Column:
    """Exactly ``aurora`` takes the full deposit path; anything else, null included, does not."""
    return F.coalesce(origin == F.lit(DEPOSIT_ORIGIN), F.lit(False))


def is_published(origin: Column) -> Column:
    return F.coalesce(origin == F.lit(PUBLISHED_ORIGIN), F.lit(False))


def _latest_first(ts_text: Column, tie: Column) -> Column:
    """Ordering key for ``min_by``: latest instant first, then the smallest tie-breaker."""
    micros = F.unix_micros(instant(ts_text))
    return F.struct(F.coalesce(-micros, F.lit(2 ** 62)).alias("t"), tie.alias("k"))


def version_order() -> Column:
    """Ordering key of the versions of one registry record; the latest is the greatest."""
    return F.struct(F.coalesce(F.unix_micros(instant(F.col("modified_time"))), F.lit(-(2 ** 62))).alias("t"),
                    F.coalesce("modified_time", F.lit("")).alias("text"))


def current_records(packages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per identifier, the row with the latest ``modified_time`` instant; exact copies collapse.

    A partial (map-side) aggregate: rows of one identifier are reduced before the shuffle. Pass the
    ``columns`` a job needs so that only they are read and carried through the aggregate. The result stays
    partitioned by identifier, so a join on it doesn't shuffle the records again.
    """
    if columns is not None:
        keep = ["identifier", "modified_time"] + [c for c in columns if c not in ("identifier", "modified_time")]
        packages = packages.select(*keep)
    cols = packages.columns
    return (packages.groupBy("identifier")
            .agg(F.max_by(F.struct(*cols), version_order()).alias("_r"))
            .select(*["identifier" if c == "identifier" else F.col("_r")[c].alias(c) for c in cols]))


def record_versions(packages: DataFrame) -> DataFrame:
    """identifier, number of distinct rows, raw first/last modified texts and the latest row's DO list."""
    distinct_rows = packages.dropDuplicates()
    ts = instant(F.col("modified_time"))
    return (distinct_rows.groupBy("identifier").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min_by("modified_time", F.struct(ts, F.col("modified_time"))).alias("first_modified"),
        F.max_by("modified_time", F.struct(ts, F.col("modified_time"))).alias("last_modified"),
        F.max_by(F.size(F.coalesce(F.col("identifiers.archivesspace_digital_objects"), F.array())),
                 F.struct(ts, F.col("modified_time"))).cast("int").alias("existing_digital_objects"),
    ))


def distinct_transfers(transfers: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Transfer rows with exact repeats collapsed (rows equal in url are copies).

    Name the ``fields`` a job needs, ``metadata.<name>`` for those in the metadata record. Only they are read and
    shuffled; the result has ``url`` and them, in their usual places. Descriptions alone run to tens of kilobytes.
    """
    if fields is not None:
        inner = [F.col(f) for f in fields if f.startswith("metadata.")]
        plain = [f for f in fields if not f.startswith("metadata.") and f != "url"]
        transfers = transfers.select("url", *plain, *([F.struct(*inner).alias("metadata")] if inner else []))
    return transfers.dropDuplicates(["url"])


def latest_by_key(df: DataFrame, key: Column, modified_col: str, url_col: str = "url") -> DataFrame:
    """One row per canonical key: the latest modified instant wins, then the smallest url.

    Adds ``_key`` and ``_rows`` (input rows sharing the key, repeats included).
    """
    cols = df.columns
    return (df.withColumn("_key", key)
            .groupBy("_key")
            .agg(F.min_by(F.struct(*cols), _latest_first(F.col(modified_col), F.col(url_col))).alias("_r"),
                 F.count(F.lit(1)).alias("_rows"))
            .select("_key", "_rows", "_r.*"))


def transfers_by_key(transfers: DataFrame) -> DataFrame:
    return latest_by_key(transfers, canonical_key(F.col("url")), "modified_time")


def accessions_by_key(accessions: DataFrame) -> DataFrame:
    return latest_by_key(accessions, canonical_key(F.col("url")), "last_modified")


def whole_records(records: DataFrame, urls: DataFrame, modified_col: str) -> DataFrame:
    """The latest record under each of the given ``urls``; other records are dropped before any is compared.

    The result stays partitioned by url, so a join on it doesn't shuffle the records again."""
    wanted = records.join(urls.distinct(), "url", "left_semi")
    latest = latest_by_key(wanted, F.col("url"), modified_col)
    return latest.select(*[F.col("_key").alias("url") if c == "url" else c for c in records.columns])


def route_by_origin(current: DataFrame) -> DataFrame:
    return current.select(
        "identifier", "origin",
        F.when(is_deposit(F.col("origin")), F.lit("deposit")).otherwise(F.lit("digital_object_only")).alias("route"),
        is_published(F.col("origin")).alias("publish"),
    )


def enrich_packages(current: DataFrame, transfers: DataFrame, accessions: DataFrame) -> DataFrame:
    """Deposit packages with their transfer and accession records attached as structs.

    The transfer is looked up by the canonical key of ``identifiers.aurora_package`` and the accession by
    the canonical key of the transfer's ``accession``. ``enrich_error`` is ``transfer_missing`` or
    ``accession_missing`` on a miss. Both lookups are plain equi-joins; adaptive execution broadcasts a
    small side at run time and splits a hot accession key across tasks.
    """
    deposits = (current.where(is_deposit(F.col("origin")))
                .withColumn("tkey", canonical_key(F.col("identifiers.aurora_package"))))
    tcols = transfers.columns
    tby = transfers_by_key(transfers)
    tside = tby.select(F.col("_key").alias("tkey"), F.struct(*tcols).alias("transfer"))
    acols = accessions.columns
    aby = accessions_by_key(accessions)
    aside = aby.select(F.col("_key").alias("akey"), F.struct(*acols).alias("accession"))
    joined = (deposits.join(tside, "tkey", "left")
              .withColumn("akey", F.when(F.col("transfer").isNotNull(),
                                         canonical_key(F.col("transfer.accession"))))
              .join(aside, "akey", "left"))
    error = (F.when(F.col("transfer").isNull(), F.lit("transfer_missing"))
             .when(F.col("accession").isNull(), F.lit("accession_missing")))
    return joined.withColumn("enrich_error", error)


def enrich_packages_report(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        F.col("identifier").alias("package_id"),
        F.col("transfer.url").alias("transfer_url"),
        F.col("accession.url").alias("accession_url"),
        F.col("transfer.metadata.title").alias("title"),
        F.col("transfer.origin").alias("origin"),
        F.col("enrich_error").alias("error"),
    )


def _spread(reference: Column) -> Column:
    """A join key for a reference that may be null.

    Packages without a reference match nothing. A key of their own keeps them from meeting in one task.
    """
    return F.coalesce(reference, F.concat(F.lit("none:"), F.col("identifier")))


def storage_lookup(df: DataFrame, stored_packages: DataFrame, uuid: Column) -> DataFrame:
    """Attach ``stored_uri`` and ``storage_problem`` (no_uuid, storage_missing, storage_error)."""
    side = stored_packages.select(F.col("uuid").alias("_lookup"), F.col("resource_uri").alias("stored_uri"),
                                  F.col("error_code").alias("_error_code"), F.lit(True).alias("_stored"))
    out = df.withColumn("_uuid", uuid).withColumn("_lookup", _spread(F.col("_uuid"))).join(side, "_lookup", "left").drop("_lookup")
    problem = (F.when(F.col("_uuid").isNull(), F.lit("no_uuid"))
               .when(F.col("_stored").isNull(), F.lit("storage_missing"))
               .when(F.col("_error_code").isNotNull(), F.lit("storage_error")))
    return out.withColumn("storage_problem", problem).drop("_stored")


def component_lookup(df: DataFrame, components: DataFrame, ref: Column) -> DataFrame:
    """Attach the referenced catalog component's ``component_uri``, display string and rights count."""
    side = components.select(
        F.col("uri").alias("_ref"), F.col("uri").alias("catalog_component_uri"),
        F.col("display_string").alias("catalog_display_string"),
        F.size(F.coalesce(F.col("rights_statements"), F.array())).alias("catalog_rights_count"),
    )
    return df.withColumn("_ref", _spread(ref)).join(side, "_ref", "left").drop("_ref")


def join_stored_objects(current: DataFrame, stored_packages: DataFrame, components: DataFrame) -> DataFrame:
    others = current.where(~is_deposit(F.col("origin")))
    with_store = storage_lookup(others, stored_packages, F.col("identifiers.archivematica_uuid"))
    with_comp = component_lookup(with_store, components, F.col("identifiers.archivesspace_archival_object"))
    error = F.coalesce(F.col("storage_problem"),
                       F.when(F.col("catalog_component_uri").isNull(), F.lit("component_missing")))
    return with_comp.select(
        F.col("identifier").alias("package_id"),
        F.col("stored_uri"),
        F.col("catalog_component_uri").alias("component_uri"),
        F.col("catalog_display_string").alias("display_string"),
        error.alias("error"),
        F.col("origin"),
    )


def split_pending(accessions: DataFrame, transfers: DataFrame) -> DataFrame:
    def rows(df: DataFrame, stage: str, id_col: str) -> DataFrame:
        return df.select(
            F.lit(stage).alias("stage"), F.col("url"),
            is_pending(F.col(id_col)).alias("pending"),
            F.when(~is_pending(F.col(id_col)), F.col(id_col)).alias("existing_uri"),
        )
    t = distinct_transfers(transfers, ["archivesspace_identifier"])
    return (rows(accessions, "accession", "archivesspace_identifier")
            .unionByName(rows(accessions, "group", "archivesspace_group_identifier"))
            .unionByName(rows(t, "component", "archivesspace_identifier")))
