"""String expressions: canonical URLs, person names, payload oxum, accession numbers, URI numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def is_pending(catalog_id: Column) -> Column:
    """A record still to be created has a null or empty catalog id (white space counts as an id)."""
    return blank_to_null(catalog_id).isNull()


def canonical_key(url: Column) -> Column:
    """Host-independent key ``/<collection>/<id>/`` of a deposit-system URL.

    Drops the query string, then all trailing slashes, and keeps the last two path segments. Null when
    fewer than two segments remain or either is empty. Path case is kept.
    """
    no_query = F.regexp_replace(url, r"(?s)[?].*$", "")
    trimmed = F.regexp_replace(no_query, r"/+$", "")
    parts = F.split(trimmed, "/")
    collection = F.try_element_at(parts, F.lit(-2))
    ident = F.try_element_at(parts, F.lit(-1))
    ok = (F.size(parts) >= 2) & (F.length(collection) > 0) & (F.length(ident) > 0)
    return F.when(url.isNotNull() & ok, F.concat(F.lit("/"), collection, F.lit("/"), ident, F.lit("/")))


def split_person_name(name: Column) -> Column:
    """(primary_name, rest_of_name) of a person name in inverted order.

    With ``', '``: split at its last occurrence. Else with a space: the last word is primary. Else the
    whole name is primary and the rest is empty. No trimming.
    """
    comma = F.regexp_extract(name, r"(?s)^(.*), (.*)$", 1)
    comma_rest = F.regexp_extract(name, r"(?s)^(.*), (.*)$", 2)
    space_rest = F.regexp_extract(name, r"(?s)^(.*) (.*)$", 1)
    space_primary = F.regexp_extract(name, r"(?s)^(.*) (.*)$", 2)
    has_comma = name.contains(", ")
    has_space = name.contains(" ")
    primary = F.when(has_comma, comma).when(has_space, space_primary).otherwise(name)
    rest = F.when(has_comma, comma_rest).when(has_space, space_rest).otherwise(F.lit(""))
    return F.when(name.isNotNull(), F.struct(primary.alias("primary_name"), rest.alias("rest_of_name")))


def two_parts(text: Column, separator_regex: str) -> Column:
    """struct(first, second, error): exactly two parts at every separator, else nulls and an error."""
    parts = F.split(text, separator_regex, -1)
    ok = text.isNotNull() & (F.size(parts) == 2)
    return F.struct(
        F.when(ok, F.try_element_at(parts, F.lit(1))).alias("first"),
        F.when(ok, F.try_element_at(parts, F.lit(2))).alias("second"),
        (~ok).alias("error"),
    )


def parse_payload_oxum(oxum: Column) -> Column:
    """``<bytes>.<files>`` split at every literal dot; parts stay strings."""
    p = two_parts(oxum, "[.]")
    return F.struct(p["first"].alias("bytes"), p["second"].alias("files"), p["error"].alias("error"))


def split_accession_number(number: Column) -> Column:
    """``YYYY:NNN`` split into the catalog's ``id_0`` and ``id_1``."""
    p = two_parts(number, ":")
    return F.struct(p["first"].alias("id_0"), p["second"].alias("id_1"), p["error"].alias("error"))


def uri_number(uri: Column) -> Column:
    """Trailing number of a catalog URI such as ``/agents/people/12`` (null when there is none)."""
    digits = F.regexp_extract(uri, r"/([0-9]+)$", 1)
    return F.when(F.length(digits) > 0, digits.try_cast("bigint"))


def first_line(text: Column) -> Column:
    """Text up to its first line break, or the whole text."""
    return F.when(text.isNotNull(), F.regexp_extract(text, r"^([^\r\n]*)", 1))
