"""Named jobs over a folder of input tables: each takes ``(spark, tables_root)`` and returns a DataFrame.

Standardization, lookup and report jobs read only the tables they need. Jobs about one ingest run
share one ``IngestRun`` until the tables change, so its stage tables are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivum.config import DEFAULT
from archivum.functions import dates as D
from archivum.functions import notes as N
from archivum.functions import rights as R
from archivum.functions import text as T
from archivum.functions.public_id import public_id
from archivum.operators import agents as ag
from archivum.operators import messages as msg
from archivum.operators import records as rec
from archivum.operators import registry as reg
from archivum.operators import storage as sto
from archivum.operators import validation as val
from archivum.operators.numbering import accession_high_water as _high_water
from archivum.operators.numbering import first_package_per_accession as _first_package
from archivum.plans.ingest import IngestRun
from archivum.sources.tables import Tables, tables_state

_RUNS: dict = {}

# Registry columns the storage and component lookups read.
STORAGE_COLUMNS = ["origin", "identifiers"]

# Transfer fields that a preview of catalog components shows.
PREVIEW_FIELDS = ["identifier", "origin", "metadata.title", "metadata.date_start", "metadata.date_end",
                  "metadata.payload_oxum", "metadata.language"]


def ingest_run(spark: SparkSession, root: str) -> IngestRun:
    """The run over the tables as they are now; jobs share it for as long as no file under ``root`` changes."""
    state = tables_state(spark, root)
    session, seen, run = _RUNS.get((id(spark), root), (None, None, None))
    if session is not spark or seen != state:
        run = IngestRun(Tables(spark, root), DEFAULT)
        _RUNS[id(spark), root] = (spark, state, run)
    return run


_WRITTEN: dict = {}


def written_run(spark: SparkSession, root: str) -> IngestRun:
    """The shared run, with every output route written once to a fresh folder under the shared
    checkpoint folder (catalog appends, component rewrites, write-backs, quarantine, events, cleanup)."""
    from archivum.plans.runs import write_run
    from archivum.sources.store import scratch_root

    run = ingest_run(spark, root)
    if _WRITTEN.get((id(spark), root)) is not run:
        write_run(run, scratch_root(spark, "ingest_run"))
        _WRITTEN[(id(spark), root)] = run
    return run


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# -- standardization jobs ----------------------------------------------------------------------------

def split_accession_numbers(spark: SparkSession, root: str) -> DataFrame:
    a = _t(spark, root).accessions.where(F.col("accession_number").isNotNull())
    p = T.split_accession_number(F.col("accession_number"))
    return a.select("url", "accession_number", p["id_0"].alias("id_0"), p["id_1"].alias("id_1"),
                    F.when(~p["error"], F.concat(p["id_0"], F.lit("-"), p["id_1"])).alias("display"),
                    p["error"].alias("error"))


def canonicalize_urls(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    urls = (t.transfers.select(F.col("url").alias("u"))
            .unionByName(t.transfers.select(F.col("accession").alias("u")))
            .unionByName(t.accessions.select(F.col("url").alias("u")))
            .unionByName(t.packages.select(F.col("identifiers.aurora_package").alias("u")))
            .unionByName(t.packages.select(F.col("identifiers.aurora_accession").alias("u"))))
    return (urls.where(F.col("u").isNotNull()).distinct()
            .select(F.col("u").alias("url"), T.canonical_key(F.col("u")).alias("key")))


def mint_public_ids(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).catalog_components.select("uri", public_id(F.col("uri")).alias("public_id"))


def describe_dates(spark: SparkSession, root: str) -> DataFrame:
    t = reg.distinct_transfers(_t(spark, root).transfers, ["metadata.date_start", "metadata.date_end"])
    d = D.describe_dates_of_texts(F.col("metadata.date_start"), F.col("metadata.date_end"))
    return t.select("url", d["date_type"].alias("date_type"), d["expression"].alias("expression"),
                    d["begin"].alias("begin"), d["end"].alias("end"), d["label"].alias("label"))


def build_extents(spark: SparkSession, root: str) -> DataFrame:
    a = _t(spark, root).accessions
    e = N.extents(F.col("extent_size"), F.col("extent_files"))
    return a.select("url", F.transform(e, lambda x: F.struct(x["number"].alias("number"),
                                                             x["extent_type"].alias("extent_type"),
                                                             x["portion"].alias("portion"))).alias("extents"))


def parse_payload_oxum(spark: SparkSession, root: str) -> DataFrame:
    t = reg.distinct_transfers(_t(spark, root).transfers, ["metadata.payload_oxum"])
    p = T.parse_payload_oxum(F.col("metadata.payload_oxum"))
    return t.select("url", F.col("metadata.payload_oxum").alias("payload_oxum"), p["bytes"].alias("bytes"),
                    p["files"].alias("files"), p["error"].alias("error"))


def build_languages(spark: SparkSession, root: str) -> DataFrame:
    t = reg.distinct_transfers(_t(spark, root).transfers, ["metadata.language"])
    codes = F.coalesce(F.col("metadata.language"), F.array().cast("array<string>"))
    return t.select("url", codes.alias("lang_materials"), N.language_code(codes).alias("language"),
                    (F.size(codes) == 0).alias("error"))


def build_notes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    g = (t.accessions.select(F.lit("group").alias("kind"), "url", F.struct(*t.accessions.columns).alias("a"))
         .select("kind", "url", rec.group_notes("a").alias("n")))
    c = reg.distinct_transfers(t.transfers, ["metadata.internal_sender_description"]).select(
        F.lit("component").alias("kind"), "url",
        N.multipart_notes([("scopecontent", F.col("metadata.internal_sender_description"))]).alias("n"))
    both = g.unionByName(c)
    return both.select("kind", "url", F.transform("n", lambda x: x["type"]).alias("note_types"),
                       F.transform("n", lambda x: x["subnotes"][0]["content"]).alias("note_texts"))


def build_external_ids(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    acc = t.accessions.select(F.lit("accession").alias("kind"), F.col("url").alias("record"),
                              F.array(F.col("url")).alias("ids"), F.array(F.lit("aurora")).alias("sources"))
    cur = reg.current_records(t.packages, ["origin", "identifiers"]).where(reg.is_deposit(F.col("origin")))
    e = rec.component_external_ids()
    comp = cur.select(F.lit("component").alias("kind"), F.col("identifier").alias("record"),
                      F.transform(e, lambda x: x["external_id"]).alias("ids"),
                      F.transform(e, lambda x: x["source"]).alias("sources"))
    return acc.unionByName(comp)


def normalize_open_dates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    recs = (reg.distinct_transfers(t.transfers, ["rights_statements"]).select(F.lit("transfer").alias("source"), F.col("url").alias("record"),
                                                       "rights_statements")
            .unionByName(t.accessions.select(F.lit("accession").alias("source"), F.col("url").alias("record"),
                                             "rights_statements"))
            .unionByName(reg.current_records(t.packages, ["rights_statements"]).select(F.lit("package").alias("source"),
                                                                F.col("identifier").alias("record"),
                                                                "rights_statements")))
    both = recs.select("source", "record", F.arrays_zip(F.col("rights_statements").alias("raw"),
                                                        R.normalize_open_dates(F.col("rights_statements")).alias("norm"))
                       .alias("z"))
    st = both.select("source", "record", F.posexplode("z").alias("sp", "s"))
    statements = st.select("source", "record", (F.col("sp") + 1).cast("int").alias("spos"),
                           F.lit(0).alias("apos"), F.col("s.raw.start_date").alias("start_date"),
                           F.col("s.raw.end_date").alias("end_date_before"), F.col("s.norm.end_date").alias("end_date"))
    acts = (st.select("source", "record", (F.col("sp") + 1).cast("int").alias("spos"),
                      F.posexplode(F.arrays_zip(F.col("s.raw.rights_granted").alias("raw"),
                                                F.col("s.norm.rights_granted").alias("norm"))).alias("ap", "a"))
            .select("source", "record", "spos", (F.col("ap") + 1).cast("int").alias("apos"),
                    F.col("a.raw.start_date").alias("start_date"), F.col("a.raw.end_date").alias("end_date_before"),
                    F.col("a.norm.end_date").alias("end_date")))
    return statements.unionByName(acts)


def map_rights_statements(spark: SparkSession, root: str) -> DataFrame:
    t = reg.distinct_transfers(_t(spark, root).transfers, ["rights_statements"])
    z = F.arrays_zip(F.col("rights_statements").alias("src"),
                     R.map_rights_statements(F.col("rights_statements")).alias("out"))
    ex = t.select("url", F.posexplode(z).alias("p", "s"))
    o = lambda n: F.col(f"s.out.{n}")
    return ex.select("url", (F.col("p") + 1).cast("int").alias("spos"), o("rights_type").alias("rights_type"),
                     o("other_rights_basis").alias("other_rights_basis"), o("jurisdiction").alias("jurisdiction"),
                     o("status").alias("status"), o("license_terms").alias("license_terms"),
                     o("statute_citation").alias("statute_citation"), o("start_date").alias("start_date"),
                     o("end_date").alias("end_date"), o("determination_date").alias("determination_date"),
                     F.col("s.out.notes")[0]["content"].alias("note_content"),
                     F.size(F.coalesce(F.col("s.src.rights_granted"), F.array())).alias("act_count"))


def map_rights_acts(spark: SparkSession, root: str) -> DataFrame:
    t = reg.distinct_transfers(_t(spark, root).transfers, ["rights_statements"])
    norm = R.normalize_open_dates(F.col("rights_statements"))
    st = t.select("url", F.posexplode(norm).alias("sp", "s"))
    acts = st.select("url", (F.col("sp") + 1).cast("int").alias("spos"),
                     F.posexplode(F.col("s.rights_granted")).alias("ap", "a"))
    m = R.map_act(F.col("a"))
    bad = ((F.col("a.start_date").isNotNull() & D.exact_date(F.col("a.start_date")).isNull())
           | (F.col("a.end_date").isNotNull() & D.exact_date(F.col("a.end_date")).isNull()))
    return acts.select("url", "spos", (F.col("ap") + 1).cast("int").alias("apos"),
                       m["act_type"].alias("act_type"), m["restriction"].alias("restriction"),
                       m["start_date"].alias("start_date"), m["end_date"].alias("end_date"),
                       bad.alias("bad_date"),
                       F.coalesce(F.try_element_at(m["notes"], F.lit(1))["content"],
                                  F.array().cast("array<string>")).alias("note_content"))


def split_person_names(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    names = (reg.distinct_transfers(t.transfers, ["metadata.record_creators"]).select(F.explode("metadata.record_creators").alias("c"))
             .unionByName(t.accessions.select(F.explode("creators").alias("c")))
             .where((F.col("c.type") == "person") & F.col("c.name").isNotNull())
             .select(F.col("c.name").alias("name")).distinct())
    p = T.split_person_name(F.col("name"))
    return names.select("name", p["primary_name"].alias("primary_name"), p["rest_of_name"].alias("rest_of_name"),
                        F.lit("inverted").alias("name_order"))


# -- readers -----------------------------------------------------------------------------------------

def read_packages(spark: SparkSession, root: str) -> DataFrame:
    """Registry records for the ids the preservation store asks for; a missing id is a failure."""
    t = _t(spark, root)
    from archivum.sources.registry import read_requested

    return read_requested(t.packages, t.stored_packages.select(F.col("uuid").alias("identifier")).distinct())


def read_deposits(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    tr = reg.transfers_by_key(t.transfers.select("url", "modified_time")).select(F.lit("transfer").alias("kind"), F.col("_key").alias("canonical_key"),
                                                  "url", F.col("_rows").alias("rows"))
    ac = reg.accessions_by_key(t.accessions.select("url", "last_modified")).select(F.lit("accession").alias("kind"), F.col("_key").alias("canonical_key"),
                                                    "url", F.col("_rows").alias("rows"))
    return tr.unionByName(ac)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    from archivum.sources.catalog import read_catalog_changes

    return read_catalog_changes(_t(spark, root), DEFAULT.as_of, DEFAULT.recent_agent_seconds)


def read_storage(spark: SparkSession, root: str) -> DataFrame:
    return sto.read_storage(_t(spark, root).stored_packages)


# -- filters and predicates --------------------------------------------------------------------------

def route_by_origin(spark: SparkSession, root: str) -> DataFrame:
    return reg.route_by_origin(reg.current_records(_t(spark, root).packages, ["origin"]))


def split_pending(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reg.split_pending(t.accessions, t.transfers)


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.validate_records(t.accessions, t.transfers)


def audit_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return val.audit_vocabularies(t.transfers, t.accessions, t.vocabularies)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return written_run(spark, root).quarantine


# -- joins and lookups -------------------------------------------------------------------------------

def _enriched(spark: SparkSession, root: str, transfer_columns: list, accession_columns: list[str]) -> DataFrame:
    """Deposit packages with the given columns of their transfers and accessions."""
    t = _t(spark, root)
    return reg.enrich_packages(reg.current_records(t.packages, ["origin", "created_time", "identifiers"]),
                               t.transfers.select("url", "accession", "modified_time", *transfer_columns),
                               t.accessions.select("url", "last_modified", *accession_columns))


def enrich_packages(spark: SparkSession, root: str) -> DataFrame:
    title = F.struct("metadata.title").alias("metadata")
    return reg.enrich_packages_report(_enriched(spark, root, ["origin", title], []))


def join_stored_objects(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    j = reg.join_stored_objects(reg.current_records(t.packages, STORAGE_COLUMNS), t.stored_packages, t.catalog_components)
    return j.select("package_id", "stored_uri", "component_uri", "display_string", "error")


def _agent_inputs(spark: SparkSession, root: str):
    t = _t(spark, root)
    mentions = ag.agent_mentions(t.accessions, t.transfers)
    resolved = ag.resolve_agents(mentions, t.catalog_agents, DEFAULT.as_of, DEFAULT.recent_agent_seconds)
    return t, mentions, resolved


def agent_mentions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ag.agent_mentions(t.accessions, t.transfers)


def resolve_agents(spark: SparkSession, root: str) -> DataFrame:
    return _agent_inputs(spark, root)[2]


def new_agents(spark: SparkSession, root: str) -> DataFrame:
    _, mentions, resolved = _agent_inputs(spark, root)
    return ag.new_agents(mentions, resolved)


def build_agents(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    pairs = ag.agent_mentions(t.accessions, t.transfers).select("type", "name").distinct()
    return ag.build_agents(pairs)


def _assigned_agents(spark: SparkSession, root: str) -> DataFrame:
    t, mentions, resolved = _agent_inputs(spark, root)
    new = resolved.where(F.col("tier") == "none").select("type", "name")
    return ag.assign_agent_uris(new, t.catalog_agents)


def assign_uris(spark: SparkSession, root: str) -> DataFrame:
    a = _assigned_agents(spark, root)
    return (a.groupBy("route").agg(F.first("existing_max").alias("existing_max"),
                                   F.count(F.lit(1)).alias("new_records"),
                                   F.min("n").alias("first_n"), F.max("n").alias("last_n")))


def agent_resolution_run(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every mention of pending records, creating each unmatched pair once."""
    t, mentions, resolved = _agent_inputs(spark, root)
    named = resolved.where(F.col("name").isNotNull())
    known = named.where(F.col("tier") != "none").select(F.col("type").alias("agent_type"), "name", "tier", "agent_uri")
    new = ag.assign_agent_uris(named.where(F.col("tier") == "none").select("type", "name"), t.catalog_agents)
    from archivum.sources.store import scratch_root, write_batch

    catalog_rows = new.select(F.col("agent_uri").alias("uri"), "type", F.col("name").alias("title"),
                              F.lit(DEFAULT.as_of).cast("timestamp").alias("system_mtime"),
                              F.lit(True).alias("indexed"))
    write_batch(catalog_rows, f"{scratch_root(spark, 'agent_resolution')}/catalog_agents", "run")
    return known.unionByName(new.select(F.col("type").alias("agent_type"), "name", F.lit("new").alias("tier"),
                                        "agent_uri"))


def link_agents(spark: SparkSession, root: str) -> DataFrame:
    t, mentions, resolved = _agent_inputs(spark, root)
    named = resolved.where(F.col("name").isNotNull())
    known = named.where(F.col("tier") != "none").select("type", "name", "agent_uri")
    new = ag.assign_agent_uris(named.where(F.col("tier") == "none").select("type", "name"), t.catalog_agents)
    resolution = known.unionByName(new.select("type", "name", "agent_uri"))
    linked = ag.link_agents(mentions, resolution)
    return linked.select("kind", "url", F.size("linked_agents").alias("n_agents"),
                         F.transform("linked_agents", lambda e: e["role"]).alias("roles"),
                         F.transform("linked_agents", lambda e: e["ref"]).alias("refs"))


def backfill_rights(spark: SparkSession, root: str) -> DataFrame:
    from archivum.operators.linking import backfill_rights as _backfill

    t = _t(spark, root)
    return _backfill(reg.current_records(t.packages, [*STORAGE_COLUMNS, "created_time", "rights_statements"]), t.catalog_components)


def attach_instances(spark: SparkSession, root: str) -> DataFrame:
    from archivum.operators.linking import attach_instances as _attach

    t = _t(spark, root)
    j = reg.join_stored_objects(reg.current_records(t.packages, STORAGE_COLUMNS), t.stored_packages, t.catalog_components)
    return _attach(j.where(F.col("error").isNull()), t.catalog_components)


def digital_object_link_audit(spark: SparkSession, root: str) -> DataFrame:
    """Digital objects that the registry and the catalog link differently."""
    from archivum.operators.linking import audit_digital_object_links

    t = _t(spark, root)
    return audit_digital_object_links(reg.current_records(t.packages, ["identifiers"]), t.catalog_components)


# -- aggregations and numbering ----------------------------------------------------------------------

def accession_high_water(spark: SparkSession, root: str) -> DataFrame:
    return _high_water(_t(spark, root).catalog_accessions)


def first_package_per_accession(spark: SparkSession, root: str) -> DataFrame:
    found = _enriched(spark, root, ["rights_statements"], []).where(F.col("enrich_error").isNull())
    return _first_package(found).select(F.col("akey").alias("accession_key"), "accession_trigger", "group_trigger", "packages")


def assign_accession_numbers(spark: SparkSession, root: str) -> DataFrame:
    n = ingest_run(spark, root).numbered_accessions
    return n.select(F.col("akey").alias("accession_key"), "seq", "accession_number")


def accession_numbering_run(spark: SparkSession, root: str) -> DataFrame:
    run = written_run(spark, root)
    n = run.numbered_accessions
    p = T.split_accession_number(F.col("accession_number"))
    return n.select(F.col("akey").alias("accession_key"), "accession_number", p["id_0"].alias("id_0"),
                    p["id_1"].alias("id_1"), F.lit(run.settings.accession_started_status).alias("process_status"))


# -- record builders ---------------------------------------------------------------------------------

def build_accessions(spark: SparkSession, root: str) -> DataFrame:
    r = ingest_run(spark, root).built_accessions
    x = lambda n: F.col(f"record.{n}")
    return r.select(
        F.col("akey").alias("accession_key"), x("title").alias("title"), x("accession_date").alias("accession_date"),
        x("acquisition_type").alias("acquisition_type"), x("content_description").alias("content_description"),
        x("access_restrictions_note").alias("access_restrictions_note"),
        x("use_restrictions_note").alias("use_restrictions_note"),
        x("related_resources")[0]["ref"].alias("related_resource"), x("id_0").alias("id_0"), x("id_1").alias("id_1"),
        x("external_ids")[0]["external_id"].alias("external_id"),
        *rec.flat_dates("record"), *rec.flat_extents("record"),
        F.col("accession.language").alias("language"),
        R.statement_count(F.col("accession.rights_statements")).alias("rights_count"),
        (F.size(F.coalesce(F.col("accession.creators"), F.array())) + 1).alias("linked_agent_count"),
        x("general_note").alias("general_note"),
    )


def build_groups(spark: SparkSession, root: str) -> DataFrame:
    r = ingest_run(spark, root).built_groups
    x = lambda n: F.col(f"record.{n}")
    d = rec.flat_dates("record")
    return r.select(
        F.col("akey").alias("accession_key"), F.col("group_trigger").alias("trigger_package"),
        x("title").alias("title"), x("level").alias("level"), x("language").alias("language"),
        x("resource.ref").alias("resource_ref"), x("parent.ref").alias("parent_ref"),
        x("external_ids")[0]["external_id"].alias("external_id"), d[0], d[1], *rec.flat_extents("record"),
        F.transform(x("notes"), lambda n: n["type"]).alias("note_types"),
        R.statement_count(F.col("trigger_rights")).alias("rights_count"),
        (F.size(F.coalesce(F.col("accession.creators"), F.array())) + 1).alias("linked_agent_count"),
    )


def build_components(spark: SparkSession, root: str) -> DataFrame:
    r = ingest_run(spark, root).built_components
    x = lambda n: F.col(f"record.{n}")
    d = rec.flat_dates("record")
    return r.select(
        "package_id", x("title").alias("title"), x("level").alias("level"), x("resource.ref").alias("resource_ref"),
        x("language").alias("language"),
        F.size(F.coalesce(F.col("transfer.metadata.language"), F.array())).alias("lang_count"),
        d[0], d[1], *rec.flat_extents("record"),
        F.try_element_at(x("notes"), F.lit(1))["subnotes"][0]["content"].alias("scope_note"),
        F.transform(x("external_ids"), lambda e: e["external_id"]).alias("external_ids"),
        R.statement_count(F.col("transfer.rights_statements")).alias("rights_count"),
        (F.size(F.coalesce(F.col("transfer.metadata.record_creators"), F.array())) + 1).alias("linked_agent_count"),
        x("parent.ref").alias("parent_ref"),
    )


def build_digital_objects(spark: SparkSession, root: str) -> DataFrame:
    r = ingest_run(spark, root).digital_object_records
    return r.select(F.col("record.digital_object_id").alias("digital_object_id"), F.col("record.title").alias("title"),
                    F.col("record.publish").alias("publish"), F.col("record.jsonmodel_type").alias("jsonmodel_type"),
                    F.col("record.repository.ref").alias("repository_ref"),
                    F.col("record.file_versions").alias("file_versions"))


def build_file_versions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    j = reg.join_stored_objects(reg.current_records(t.packages, STORAGE_COLUMNS), t.stored_packages, t.catalog_components)
    ok = j.where(F.col("error").isNull())
    return ok.select("package_id", rec.file_versions(F.col("stored_uri"), F.col("origin"), F.col("component_uri"),
                                                     DEFAULT).alias("file_versions"))


def merge_identifiers(spark: SparkSession, root: str) -> DataFrame:
    from archivum.operators.linking import merge_existing_identifiers

    found = _enriched(spark, root, ["archivesspace_identifier"],
                      ["resource", "archivesspace_identifier", "archivesspace_group_identifier"])
    return merge_existing_identifiers(found.where(F.col("enrich_error").isNull()))


# -- write-backs -------------------------------------------------------------------------------------

def accession_writeback(spark: SparkSession, root: str) -> DataFrame:
    w = written_run(spark, root).accession_writeback
    return w.select("url", "accession_written", "group_written", "accession_number", "process_status",
                    "archivesspace_identifier", "archivesspace_group_identifier")


def package_writeback(spark: SparkSession, root: str) -> DataFrame:
    run = written_run(spark, root)
    s = run.settings
    st = run.stages
    ok = F.col("outcome") == "SUCCESS"
    upd = ok & F.col("is_deposit")
    return st.select("package_id", ok.alias("registry_patched"), upd.alias("transfer_updated"),
                     F.when(upd, F.lit(s.package_complete_status)).otherwise(F.col("transfer_status"))
                     .cast("int").alias("status"))


def registry_sync(spark: SparkSession, root: str) -> DataFrame:
    p = written_run(spark, root).registry_patch
    return p.select(F.col("identifier").alias("package_id"), "patched",
                    F.size(F.coalesce(F.col("identifiers.archivesspace_digital_objects"), F.array())).cast("int")
                    .alias("digital_object_count"))


def catalog_component_update(spark: SparkSession, root: str) -> DataFrame:
    u = written_run(spark, root).component_updates
    return u.select("component_uri", "instances_added", "instance_count", "rights_backfilled", "rights_count")


def lifecycle_events(spark: SparkSession, root: str) -> DataFrame:
    return written_run(spark, root).events


def cleanup_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    cur = reg.current_records(t.packages, ["origin"]).select(F.col("identifier").alias("package_id"), "origin")
    return sto.cleanup_manifest(cur, t.origin_paths, DEFAULT.staging_bucket).select("package_id", "bucket",
                                                                                  "config_key", "key")


def cleanup_manifest_written(spark: SparkSession, root: str) -> DataFrame:
    """The staging cleanup manifest, written as a committed table; nothing is deleted."""
    from archivum.sources.store import read_committed, scratch_root, write_batch

    table = f"{scratch_root(spark, 'cleanup_manifest')}/manifest"
    write_batch(cleanup_manifest(spark, root), table, "run")
    return read_committed(spark, table).drop("batch_id")


def staging_leftovers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sto.staging_leftovers(t.staged_objects, cleanup_manifest(spark, root))


def storage_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sto.storage_orphans(t.stored_packages, t.packages)


# -- whole-run jobs ----------------------------------------------------------------------------------

def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    return ingest_run(spark, root).outcomes


def deposit_component_preview(spark: SparkSession, root: str) -> DataFrame:
    """What catalog component each deposit transfer becomes, without writing anything."""
    t = reg.distinct_transfers(_t(spark, root).transfers, PREVIEW_FIELDS).where(reg.is_deposit(F.col("origin")))
    d = D.describe_dates_of_texts(F.col("metadata.date_start"), F.col("metadata.date_end"))
    ox = T.parse_payload_oxum(F.col("metadata.payload_oxum"))
    return t.select("url", F.col("identifier").alias("package_id"), F.col("metadata.title").alias("title"),
                    F.lit("file").alias("level"), d["date_type"].alias("date_type"),
                    d["expression"].alias("date_expression"), ox["bytes"].alias("extent_bytes"),
                    ox["files"].alias("extent_files"), N.language_code(F.col("metadata.language")).alias("language"))


# -- reports -----------------------------------------------------------------------------------------

def reference_audit(spark: SparkSession, root: str) -> DataFrame:
    from archivum.operators.reports import reference_audit as _audit

    return _audit(_t(spark, root))


def duplicate_agents_report(spark: SparkSession, root: str) -> DataFrame:
    from archivum.operators.reports import duplicate_agents

    return duplicate_agents(_t(spark, root).catalog_agents)


def rights_divergence(spark: SparkSession, root: str) -> DataFrame:
    from archivum.operators.reports import rights_divergence as _div

    t = _t(spark, root)
    return _div(t.transfers, t.accessions)


def resubmission_report(spark: SparkSession, root: str) -> DataFrame:
    v = reg.record_versions(_t(spark, root).packages)
    return v.where(F.col("versions") >= 2)


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return msg.failure_summary(_t(spark, root).notifications)


def stalled_packages(spark: SparkSession, root: str) -> DataFrame:
    return msg.stalled_packages(_t(spark, root).notifications, DEFAULT.as_of)


def apply_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Conform distinct transfers to a component preview schema with every rule form: renames,
    computed and many-to-one values, one source split into two targets, a nested list, same-name copies
    and defaults."""
    from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

    from archivum.operators.mapping import apply_mapping as _map

    t = reg.distinct_transfers(_t(spark, root).transfers, [*PREVIEW_FIELDS, "rights_statements"])
    s = StringType()
    target = StructType([
        StructField("url", s), StructField("identifier", s), StructField("origin", s), StructField("title", s),
        StructField("jsonmodel_type", s), StructField("level", s), StructField("publish", BooleanType()),
        StructField("language", s), StructField("date_expression", s), StructField("extent_bytes", s),
        StructField("extent_files", s), StructField("rights_types", ArrayType(s)),
    ])
    oxum = T.parse_payload_oxum(F.col("metadata.payload_oxum"))
    rules = {
        "title": F.col("metadata.title"),
        "language": N.language_code(F.col("metadata.language")),
        "date_expression": D.describe_dates_of_texts(F.col("metadata.date_start"), F.col("metadata.date_end"))["expression"],
        "extent_bytes": oxum["bytes"],
        "extent_files": oxum["files"],
        "rights_types": F.transform(R.map_rights_statements(F.col("rights_statements")), lambda r: r["rights_type"]),
    }
    return _map(t, target, rules, defaults={"jsonmodel_type": "archival_object", "level": "file", "publish": False})


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Packages of one run per origin, route, outcome and failing stage, with how many reached a component."""
    st = ingest_run(spark, root).stages
    route = F.when(F.col("is_deposit"), F.lit("deposit")).otherwise(F.lit("digital_object_only"))
    return (st.groupBy("origin", route.alias("route"), "outcome", "stage")
            .agg(F.count(F.lit(1)).alias("packages"),
                 F.count("component_uri").alias("with_component")))


def accession_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Pending accessions reached by deposit packages: how many packages wait on each, the oldest one,
    and whether the run numbers it or which violations block it."""
    run = ingest_run(spark, root)
    numbered = run.numbered_accessions.select("akey", F.lit(True).alias("_numbered"), "accession_number")
    pending = run.accession_state.where(F.col("acc_pending"))
    return (pending.join(numbered, "akey", "left")
            .select(F.col("akey").alias("accession_key"), "accession_url",
                    "packages", F.col("accession_trigger").alias("first_package"),
                    F.coalesce("_numbered", F.lit(False)).alias("numbered"), "accession_number",
                    F.col("acc_violations").alias("violations")))


def agent_near_matches(spark: SparkSession, root: str) -> DataFrame:
    """Agents that a new agent probably duplicates, for review before it is created."""
    from archivum.operators.near_names import near_matches

    t, mentions, resolved = _agent_inputs(spark, root)
    return near_matches(ag.new_agents(mentions, resolved), t.catalog_agents)


def accession_extent_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing, surplus or unreadable material per accession."""
    from archivum.operators.reports import accession_extent_check as _check

    t = _t(spark, root)
    return _check(t.accessions, t.transfers)


def retry_plan(spark: SparkSession, root: str) -> DataFrame:
    """What to do about each package of this service that failed or never finished."""
    from archivum.operators.reports import retry_plan as _plan

    t, run = _t(spark, root), ingest_run(spark, root)
    status = msg.package_status(t.notifications).where(F.col("service") == DEFAULT.service)
    return _plan(status, reg.current_records(t.packages, STORAGE_COLUMNS), run.quarantine, run.deposit_stages, DEFAULT.as_of)


def agent_link_audit(spark: SparkSession, root: str) -> DataFrame:
    """Links from the run's new records to agents that it created, and which mention caused each agent."""
    return ingest_run(spark, root).links_to_new_agents


def ingest_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """How long the ingest takes per service and month, to see when it slows down."""
    return msg.ingest_turnaround(_t(spark, root).notifications)


def restriction_review(spark: SparkSession, root: str) -> DataFrame:
    """Restrictions on packages that are in force, have lapsed, or need a person to read them."""
    from archivum.operators.reports import restriction_review as _review

    t = _t(spark, root)
    return _review(t.packages, t.transfers, DEFAULT.as_of)
