"""Agents that are probably the same under another spelling or word order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivum.functions.text import uri_number


def name_form(name: Column) -> Column:
    """The words of a name in lower case and alphabetical order; null if it has none."""
    words = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.nullif(F.array_join(F.array_sort(F.transform(words, F.lower)), " "), F.lit(""))


def _variants(form: Column) -> Column:
    """Hashes of the form and of every form that leaves one of its characters out."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(form)),
                          lambda i: F.concat(F.substring(form, 1, i - 1), F.substring(form, i + 1, F.length(form))))
    return F.array_distinct(F.transform(F.concat(F.array(form), shorter), lambda v: F.xxhash64("type", v)))


def near_matches(new_agents: DataFrame, catalog_agents: DataFrame) -> DataFrame:
    """Catalog agents and other new agents whose names differ little from that of a new agent (``type``, ``name``).

    ``match`` is ``words`` if the names have the same words in any order, whatever case and punctuation, and
    ``spelling`` if their forms differ by one character added, left out or replaced. Two forms that do have a variant in
    common, so an equality join finds them; a comparison of the forms then decides. Each form is looked up once, however
    many names have it. ``catalog_uri`` is the catalog's agent of exactly that name with the smallest number.
    """
    new = new_agents.select("type", "name").distinct().withColumn("form", name_form(F.col("name"))).where("form IS NOT NULL")
    titles = catalog_agents.groupBy("type", F.col("title").alias("name")).agg(
        F.min_by("uri", F.struct(F.coalesce(uri_number(F.col("uri")), F.lit(2**62)), "uri")).alias("catalog_uri"), F.lit(True).alias("in_catalog"))
    known = (titles.unionByName(new.select("type", "name"), allowMissingColumns=True).groupBy("type", "name")
             .agg(F.max("catalog_uri").alias("catalog_uri"), F.coalesce(F.max("in_catalog"), F.lit(False)).alias("in_catalog"))
             .withColumn("other_form", name_form(F.col("name"))).where("other_form IS NOT NULL"))
    forms = new.select("type", "form").distinct().select("type", "form", F.explode(_variants(F.col("form"))).alias("variant"))
    others = (known.select("type", "other_form").distinct()
              .select(F.col("type").alias("other_type"), "other_form", F.explode(_variants(F.col("other_form"))).alias("variant")))
    alike = (forms.join(others, "variant").where((F.col("type") == F.col("other_type")) & (F.levenshtein("form", "other_form", 1) >= 0))
             .select("type", "form", "other_form").distinct())
    match = F.when(F.col("form") == F.col("other_form"), "words").otherwise("spelling")
    return (new.join(alike, ["type", "form"]).join(known.withColumnRenamed("name", "other_name"), ["type", "other_form"])
            .where((F.col("name") != F.col("other_name")) | F.col("in_catalog"))
            .select("type", "name", "other_name", match.alias("match"), "in_catalog", "catalog_uri"))
