"""JSON documents in and out: decoding message bodies and rendering catalog records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def single_object(body: Column) -> Column:
    """The JSON object that ``body`` consists of, as a variant; null for anything else.

    The parser stops after the first value. So the body becomes the first element of an array that ends with the
    body's own digest, which is the second element only if the body is exactly one value.
    """
    digest = F.md5(body.cast("binary"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')))
    value = F.try_variant_get(wrapped, "$[0]", "variant")
    complete = F.try_variant_get(wrapped, "$[1]", "string") == digest
    return F.when(complete & F.schema_of_variant(value).startswith("OBJECT"), value)


def decode_bodies(notifications: DataFrame) -> DataFrame:
    """Typed fields of JSON message bodies; anything but a single JSON object is malformed and kept raw.

    Parsing is the JVM's variant parser, so malformed text becomes a null instead of failing the job.
    """
    rows = notifications.where(F.col("body").isNotNull())
    v = single_object(F.col("body"))
    is_object = v.isNotNull()
    get = lambda path: F.try_variant_get(v, path, "string")
    return rows.select(
        "message_id",
        (~is_object).alias("malformed"),
        get("$.identifier").alias("identifier"),
        get("$.origin").alias("origin"),
        get("$.identifiers.archivematica_uuid").alias("archivematica_uuid"),
        F.when(~is_object, F.col("body")).alias("raw"),
    )


def export_components(components: DataFrame) -> DataFrame:
    """Catalog-ready JSON of component records: explicit nulls, ``[]`` for empty lists, ``parent`` as
    ``{"ref": ...}`` or ``{}``, dates as ``yyyy-MM-dd`` and times as ISO 8601 UTC."""
    parent = F.when(F.col("parent_ref").isNull(), F.create_map().cast("map<string,string>")) \
        .otherwise(F.create_map(F.lit("ref"), F.col("parent_ref")))
    fields = [parent.alias("parent") if c == "parent_ref" else F.col(c) for c in components.columns]
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC",
                                        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                        "dateFormat": "yyyy-MM-dd"})
    return components.select("uri", doc.alias("json")).withColumn(
        "key_count", F.size(F.json_object_keys(F.col("json"))).cast("int"))


def write_json_documents(docs: DataFrame, path: str) -> None:
    """One JSON document per line, one line per record."""
    docs.select(F.col("json").alias("value")).write.mode("errorifexists").text(path)
