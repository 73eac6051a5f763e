"""Repairs of stored records: components from corrected transfers, registry identifiers from success messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from archivum.functions.dates import instant
from archivum.functions.rights import catalog_rights, map_rights_statements
from archivum.operators.registry import current_records, latest_by_key, whole_records
from archivum.operators.validation import component_problems
from archivum.sources.json_codec import single_object


def _comparable(rights: Column) -> Column:
    """Rights in which a null list equals an empty one."""
    return F.transform(F.coalesce(rights, F.array()), lambda s: s.withField("acts", F.coalesce(s["acts"], F.array())))


def outdated_components(components: DataFrame, transfers: DataFrame) -> DataFrame:
    """Components that changed last before the transfer they describe did, with what the transfer makes of them.

    Of several transfers of a component the latest counts. ``applied`` is false where a transfer is too faulty to become
    a component; such a component stays as it is. Whole transfers are read only for components that are outdated.
    ``new_rights`` are the rights that the component gets.
    """
    named = transfers.where("archivesspace_identifier IS NOT NULL").select("url", "modified_time", "archivesspace_identifier")
    latest = latest_by_key(named, F.col("archivesspace_identifier"), "modified_time").withColumnRenamed("_key", "uri")
    due = (components.select("uri", "system_mtime").join(latest, "uri")
           .where(F.col("system_mtime") < instant(F.col("modified_time"))).select("uri", "url"))
    judged = transfers.select("url", "modified_time", F.col("metadata.title").alias("new_title"),
                              (F.size(component_problems()) == 0).alias("applied"), "rights_statements")
    found = due.join(whole_records(judged, due.select("url"), "modified_time"), "url")
    rights = catalog_rights(map_rights_statements(F.col("rights_statements")))
    both = components.select("uri", "title", F.col("rights_statements").alias("old_rights")).join(
        found.select("uri", "url", "new_title", "applied", rights.alias("new_rights")), "uri")
    applied = F.col("applied")
    return both.select(
        F.col("uri").alias("component_uri"), F.col("url").alias("transfer_url"), "applied",
        F.when(applied, F.col("new_title")).otherwise(F.col("title")).alias("title"),
        (applied & ~F.col("title").eqNullSafe(F.col("new_title"))).alias("title_changed"),
        (applied & (_comparable(F.col("old_rights")) != _comparable(F.col("new_rights")))).alias("rights_changed"), "new_rights")


def refresh_components(components: DataFrame, outdated: DataFrame) -> DataFrame:
    """The whole new records of components that ``outdated_components`` brings up to date; other fields stay."""
    taken = outdated.where("applied").select(F.col("component_uri").alias("uri"), F.col("title").alias("_title"), "new_rights")
    new = {"title": "_title", "display_string": "_title", "rights_statements": "new_rights"}
    return components.join(taken, "uri").select(*[F.col(new.get(c, c)).alias(c) for c in components.columns])


def _texts(record: Column, path: str) -> Column:
    """The text values of a JSON array; values of other types are left out."""
    values = F.filter(F.try_variant_get(record, path, "array<variant>"), lambda v: F.schema_of_variant(v) == "STRING")
    return F.transform(values, lambda v: F.try_variant_get(v, "$", "string"))


def _identifiers_in(record: Column, fields: StructType) -> Column:
    """The identifiers of a JSON registry record; '' and values that are no texts count as missing."""
    def text(path: str) -> Column:
        is_text = F.schema_of_variant(F.try_variant_get(record, path, "variant")) == "STRING"
        return F.when(is_text, F.nullif(F.try_variant_get(record, path, "string"), F.lit("")))

    return F.struct(*[(_texts(record, f"$.{f.name}") if isinstance(f.dataType, ArrayType) else text(f"$.{f.name}")).alias(f.name)
                      for f in fields])


def lost_identifiers(packages: DataFrame, notifications: DataFrame, service: str) -> DataFrame:
    """Current registry records (``identifier``) that lack identifiers which their last success message had.

    ``lost`` lists them as (``field``, ``value``), a list's values in the order of the message. Values that a record has
    are never replaced. Message bodies are reduced to their identifiers before they are shuffled.
    """
    fields = StructType([f for f in packages.schema["identifiers"].dataType
                         if f.dataType in (StringType(), ArrayType(StringType()))])
    record = F.try_variant_get(single_object(F.col("body")), "$.identifiers", "variant")
    told = (notifications.where((F.col("service") == service) & (F.col("outcome") == "SUCCESS"))
            .select("package_id", "sent_at", "message_id", record.alias("record"))
            .where(F.schema_of_variant("record").startswith("OBJECT"))
            .select("package_id", "sent_at", "message_id", _identifiers_in(F.col("record"), fields).alias("told")))
    last = F.struct((-F.unix_micros("sent_at")).alias("t"), "message_id")
    told = told.groupBy(F.col("package_id").alias("identifier")).agg(F.min_by("told", last).alias("told"))

    def lost(name: str, is_list: bool) -> Column:
        had, has = F.col(f"told.{name}"), F.col(f"identifiers.{name}")
        if is_list:
            values = F.array_except(F.filter(had, lambda v: v != ""), F.coalesce(has, F.array()))
        else:
            values = F.when(had.isNotNull() & (F.coalesce(has, F.lit("")) == ""), F.array(had))
        entries = F.transform(values, lambda v: F.struct(F.lit(name).alias("field"), v.alias("value")))
        return F.coalesce(entries, F.array())

    found = F.concat(*[lost(f.name, isinstance(f.dataType, ArrayType)) for f in fields])
    return (current_records(packages, ["identifiers"]).join(told, "identifier")
            .select("identifier", found.alias("lost")).where(F.size("lost") > 0))


def restore_identifiers(packages: DataFrame, lost: DataFrame) -> DataFrame:
    """The whole current records of packages in ``lost``, with their lost identifiers put back."""
    damaged = current_records(packages.join(lost.select("identifier"), "identifier", "left_semi")).join(lost, "identifier")

    def restored(f) -> Column:
        values = F.transform(F.filter("lost", lambda e: e["field"] == f.name), lambda e: e["value"])
        old = F.col(f"identifiers.{f.name}")
        if isinstance(f.dataType, ArrayType):
            return F.when(F.size(values) > 0, F.concat(F.coalesce(old, F.array()), values)).otherwise(old)
        return F.coalesce(F.try_element_at(values, F.lit(1)), old) if f.dataType == StringType() else old

    whole = F.struct(*[restored(f).alias(f.name) for f in packages.schema["identifiers"].dataType])
    return damaged.select(*[whole.alias(c) if c == "identifiers" else F.col(c) for c in packages.columns])
