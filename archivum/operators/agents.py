"""Agent mentions, two-tier resolution against the catalog, new agents and linked-agent lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivum.functions.text import is_pending, split_person_name, uri_number
from archivum.operators.registry import distinct_transfers
from archivum.operators.validation import valid_creator_type

# Catalog route of each agent type.
AGENT_ROUTES = {"person": "/agents/people", "organization": "/agents/corporate_entities",
                "family": "/agents/families"}
# Catalog agent model of each agent type.
AGENT_MODELS = {"person": "agent_person", "organization": "agent_corporate_entity", "family": "agent_family"}

_CREATOR = "array<struct<name:string,type:string>>"


def _mentions(df: DataFrame, kind: str, creators: str, organization: str) -> DataFrame:
    org = F.struct(F.col(organization).alias("name"), F.lit("organization").alias("type"))
    listed = F.concat(F.coalesce(F.col(creators), F.array().cast(_CREATOR)), F.array(org))
    return (df.select(F.lit(kind).alias("kind"), "url", F.posexplode(listed).alias("p", "c"))
            .select("kind", "url", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("c.type").alias("type"), F.col("c.name").alias("name")))


def agent_mentions_of(accessions_pending: DataFrame | None, groups_pending: DataFrame | None,
                      transfers_pending: DataFrame | None) -> DataFrame:
    """Mentions of the given pending records: creators in list order, then the source organization."""
    parts = []
    if accessions_pending is not None:
        parts.append(_mentions(accessions_pending, "accession", "creators", "organization"))
    if groups_pending is not None:
        parts.append(_mentions(groups_pending, "group", "creators", "organization"))
    if transfers_pending is not None:
        parts.append(_mentions(transfers_pending, "component", "metadata.record_creators",
                               "metadata.source_organization"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def agent_mentions(accessions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Mentions of every pending accession, pending group and distinct pending transfer."""
    return agent_mentions_of(
        accessions.where(is_pending(F.col("archivesspace_identifier"))),
        accessions.where(is_pending(F.col("archivesspace_group_identifier"))),
        distinct_transfers(transfers, ["archivesspace_identifier", "metadata.record_creators", "metadata.source_organization"])
        .where(is_pending(F.col("archivesspace_identifier"))),
    )


def resolve_agents(mentions: DataFrame, catalog_agents: DataFrame, as_of: str, recent_seconds: int) -> DataFrame:
    """Distinct (type, name) pairs of valid type with tier ``indexed``, ``recent`` or ``none``.

    Candidates of both tiers are reduced to one agent per (type, title) before the join (lowest tier,
    then smallest URI number), so repeated titles never multiply rows.
    """
    pairs = mentions.where(valid_creator_type(F.col("type"))).select("type", "name").distinct()
    bound = F.lit(as_of).cast("timestamp") - F.make_dt_interval(secs=F.lit(recent_seconds))
    indexed = catalog_agents.where(F.col("indexed")).select("type", "title", "uri", F.lit(0).alias("tier_rank"))
    recent = (catalog_agents.where(F.col("system_mtime") >= bound)
              .select("type", "title", "uri", F.lit(1).alias("tier_rank")))
    best = (indexed.unionByName(recent)
            .groupBy("type", F.col("title").alias("name"))
            .agg(F.min_by(F.struct("tier_rank", "uri"), F.struct("tier_rank", uri_number(F.col("uri")), "uri"))
                 .alias("m")))
    out = pairs.join(best, ["type", "name"], "left")
    tier = (F.when(F.col("m.tier_rank") == 0, F.lit("indexed"))
            .when(F.col("m.tier_rank") == 1, F.lit("recent")).otherwise(F.lit("none")))
    return out.select("type", "name", tier.alias("tier"), F.col("m.uri").alias("agent_uri"))


def new_agents(mentions: DataFrame, resolved: DataFrame) -> DataFrame:
    counts = mentions.groupBy("type", "name").agg(F.count(F.lit(1)).alias("mentions"))
    unresolved = resolved.where(F.col("tier") == "none").select("type", "name")
    return unresolved.join(counts, [unresolved["type"].eqNullSafe(counts["type"]),
                                    unresolved["name"].eqNullSafe(counts["name"])], "left") \
        .select(unresolved["type"], unresolved["name"], F.coalesce(counts["mentions"], F.lit(0)).alias("mentions"))


def build_agents(pairs: DataFrame) -> DataFrame:
    """Catalog agent records for (type, name) pairs of valid type and non-null name."""
    ok = pairs.where(valid_creator_type(F.col("type")) & F.col("name").isNotNull())
    t = F.col("type")
    person = split_person_name(F.col("name"))
    model = F.when(t == "person", F.lit(AGENT_MODELS["person"])) \
        .when(t == "organization", F.lit(AGENT_MODELS["organization"])) \
        .otherwise(F.lit(AGENT_MODELS["family"]))
    return ok.select(
        "type", "name",
        model.alias("agent_type"),
        F.when(t == "person", person["primary_name"]).when(t == "organization", F.col("name")).alias("primary_name"),
        F.when(t == "person", person["rest_of_name"]).alias("rest_of_name"),
        F.when(t == "family", F.col("name")).alias("family_name"),
        F.when(t == "person", F.lit("inverted")).alias("name_order"),
        F.lit("dacs").alias("rules"),
        F.lit("local").alias("source"),
        F.lit(True).alias("sort_name_auto_generate"),
    )


def route_of(type_col) -> F.Column:
    expr = None
    for t, r in AGENT_ROUTES.items():
        expr = F.when(type_col == t, F.lit(r)) if expr is None else expr.when(type_col == t, F.lit(r))
    return expr


def route_maxima(catalog_agents: DataFrame) -> DataFrame:
    """Largest trailing URI number per agent route (3 rows at most)."""
    routes = F.array(*[F.lit(r) for r in AGENT_ROUTES.values()])
    known = catalog_agents.select(
        F.regexp_extract("uri", r"^(.*)/[0-9]+$", 1).alias("route"), uri_number(F.col("uri")).alias("n"))
    maxima = known.groupBy("route").agg(F.max("n").alias("existing_max"))
    base = catalog_agents.sparkSession.range(1).select(F.explode(routes).alias("route"))
    return (base.join(maxima, "route", "left")
            .select("route", F.coalesce("existing_max", F.lit(0)).cast("bigint").alias("existing_max")))


def assign_agent_uris(new_pairs: DataFrame, catalog_agents: DataFrame) -> DataFrame:
    """Number new agents per route after the route's largest existing number, gap-free."""
    from archivum.operators.numbering import sequence_numbers

    # Empty names come last, so the numbers of the others don't depend on whether they are included.
    with_route = new_pairs.withColumn("route", route_of(F.col("type"))).withColumn("_unnamed", F.col("name") == "")
    ranked = sequence_numbers(with_route, ["_unnamed", "name"], group_cols=["route"], name="_rank").drop("_unnamed")
    maxima = route_maxima(catalog_agents)
    return (ranked.join(F.broadcast(maxima), "route", "left")
            .withColumn("n", F.col("existing_max") + F.col("_rank"))
            .withColumn("agent_uri", F.concat(F.col("route"), F.lit("/"), F.col("n").cast("string")))
            .drop("_rank"))


def link_agents(mentions: DataFrame, resolution: DataFrame) -> DataFrame:
    """Per record, its linked creator agents in mention order, duplicates kept.

    Each group holds only one record's own mentions, so the collected list is bounded by that record.
    """
    valid = valid_creator_type(F.col("type")) & F.col("name").isNotNull()
    joined = mentions.join(resolution.select("type", "name", "agent_uri"), ["type", "name"], "left")
    entry = F.when(valid, F.struct(F.col("pos"), F.lit("creator").alias("role"),
                                   F.lit(None).cast("string").alias("relator"), F.col("agent_uri").alias("ref")))
    grouped = joined.groupBy("kind", "url").agg(F.array_sort(F.collect_list(entry)).alias("_l"))
    linked = F.transform("_l", lambda e: F.struct(e["role"].alias("role"), e["relator"].alias("relator"),
                                                  e["ref"].alias("ref")))
    return grouped.select("kind", "url", linked.alias("linked_agents"))
