"""The whole ingest over all packages of a run, as one set of DataFrame stages.

Stages follow the per-package flow: current registry record -> route -> enrich deposit packages with
their transfer and accession -> validate pending records -> pick trigger packages -> number accessions
-> resolve and create agents -> build accessions, record groups and components -> check storage and the
component -> build digital objects -> update components -> write back identifiers -> events and cleanup.

A package stops at its first failing stage; records from its earlier stages stay, other packages go on.
Records shared by several packages (accessions, groups, agents) are reduced to one row per record
before anything is created, so each is created once. Numbers and URIs are assigned gap-free in arrival
order (``created_time`` instant, then identifier) with a distributed numbering step, and the stage
tables are written, so every output of a run sees the same numbers.

Stage tables hold keys, flags, violation codes and short fields only. Whole registry, transfer and accession
records, with descriptions of tens of kilobytes, are fetched where an output record is built from them.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivum.config import DEFAULT, Settings
from archivum.functions.rights import catalog_rights, has_bad_rights, map_rights_statements, normalize_open_dates, statement_count
from archivum.functions.text import is_pending
from archivum.operators import agents as ag
from archivum.operators import records as rec
from archivum.operators.numbering import (
    accession_high_water,
    assign_route_uris,
    first_package_per_accession,
    route_maxima,
    sequence_numbers,
    trigger_order,
)
from archivum.operators.registry import (
    accessions_by_key,
    component_lookup,
    current_records,
    enrich_packages,
    is_deposit,
    is_published,
    storage_lookup,
    whole_records,
)
from archivum.operators.validation import accession_violations, component_problems
from archivum.session import tune
from archivum.sources.stages import StageTables
from archivum.sources.tables import Tables

STAGES = ("transfer", "accession", "group", "component", "digital_object")


class IngestRun:
    """Lazily computed stages of one ingest run over ``tables`` (or over ``packages`` if given).

    ``stored`` holds the stage tables; give a run those of a stopped one to continue it.
    """

    def __init__(self, tables: Tables, settings: Settings = DEFAULT, packages: DataFrame | None = None,
                 known_digital_objects: DataFrame | None = None, original: Tables | None = None,
                 stored: StageTables | None = None):
        tune(tables.spark)
        self.tables = tables
        # Tables as they were before any earlier micro-batch; the group rule judges pending groups there.
        self.original = original
        self.settings = settings
        self.stored = stored or StageTables(tables.spark)
        self._packages = packages if packages is not None else tables.packages
        # Digital-object URIs created earlier (for example by earlier micro-batches), column ``u``.
        self._known_dos = known_digital_objects

    # -- registry and deposit lookups ---------------------------------------------------------------

    @cached_property
    def current(self) -> DataFrame:
        """Keys and flags of the current registry records."""
        rights = F.col("rights_statements")
        keys = F.struct("identifiers.aurora_package", "identifiers.archivematica_uuid", "identifiers.archivesspace_archival_object")
        narrow = self._packages.select(
            "identifier", "modified_time", "created_time", "origin", is_deposit(F.col("origin")).alias("is_deposit"),
            keys.alias("identifiers"), has_bad_rights(normalize_open_dates(rights)).alias("bad_rights"),
            F.size(F.coalesce(rights, F.array())).alias("rights_count"))
        return self.stored.keep("current", lambda: current_records(narrow))

    def _judged_transfers(self) -> DataFrame:
        """What the stages need to know of each transfer, its descriptions reduced to violation codes."""
        rights = F.col("rights_statements")
        return self.tables.transfers.select(
            "url", "accession", "modified_time", "process_status", "archivesspace_identifier", F.col("metadata.title").alias("title"),
            component_problems().alias("problems"), has_bad_rights(normalize_open_dates(rights)).alias("bad_rights"),
            statement_count(rights).alias("rights_count"))

    @cached_property
    def enriched(self) -> DataFrame:
        """Deposit packages with what the stages need of their transfer and accession."""
        return self.stored.keep("enriched", lambda: enrich_packages(
            self.current, self._judged_transfers(), self.tables.accessions.select("url", "resource", "last_modified")))

    @cached_property
    def enriched_ok(self) -> DataFrame:
        return self.enriched.where(F.col("enrich_error").isNull())

    @cached_property
    def accession_state(self) -> DataFrame:
        """One row per accession reached by a deposit package: pending flags, violations, trigger packages."""
        narrow = self.tables.accessions.select(
            "url", "last_modified", "archivesspace_identifier", "archivesspace_group_identifier",
            accession_violations().alias("acc_violations"))

        def build() -> DataFrame:
            triggers = first_package_per_accession(self.enriched_ok, F.col("transfer.bad_rights"))
            return (accessions_by_key(narrow).withColumnRenamed("_key", "akey").join(triggers, "akey")
                    .withColumnRenamed("url", "accession_url").drop("_rows", "last_modified")
                    .withColumn("acc_pending", is_pending(F.col("archivesspace_identifier")))
                    .withColumn("grp_pending", is_pending(F.col("archivesspace_group_identifier"))))

        return self.stored.keep("accession_state", build)

    # -- accession numbering ---------------------------------------------------------------------------

    @cached_property
    def last_numbers(self) -> dict[str, int]:
        """Per catalog route, the largest number that any table names.

        A URI counts as taken wherever it is mentioned, also when the record behind it is gone: a new record
        under that URI would inherit whatever still points at it.
        """
        t, s = self.tables, self.settings

        def registry(packages: DataFrame) -> DataFrame:
            ids = F.col("identifiers")
            own = F.array(ids["archivesspace_accession"], ids["archivesspace_group"], ids["archivesspace_archival_object"])
            return packages.select(F.explode(F.concat(own, F.coalesce(ids["archivesspace_digital_objects"], F.array()))).alias("u"))

        instances = F.transform(F.coalesce("instances", F.array()), lambda i: i["digital_object"]["ref"])
        named = [
            registry(t.packages), registry(self._packages),
            t.accessions.select(F.explode(F.array("archivesspace_identifier", "archivesspace_group_identifier")).alias("u")),
            t.transfers.select(F.explode(F.array("archivesspace_identifier", "archivesspace_parent_identifier")).alias("u")),
            t.catalog_accessions.select(F.col("uri").alias("u")),
            t.catalog_components.select(F.explode(F.concat(F.array("uri", "parent_ref"), instances)).alias("u")),
        ]
        if self._known_dos is not None:
            named.append(self._known_dos.select("u"))
        routes = [f"{s.repository}/{kind}" for kind in ("accessions", "archival_objects", "digital_objects")]
        return route_maxima(reduce(DataFrame.union, named), "u", routes)

    @cached_property
    def high_water(self) -> DataFrame:
        return accession_high_water(self.tables.catalog_accessions)

    @cached_property
    def run_high_water(self) -> int:
        row = self.high_water.where(F.col("year") == self.settings.run_year).select("high_water").first()
        return int(row[0]) if row else 0

    @cached_property
    def numbered_accessions(self) -> DataFrame:
        """Valid pending accessions with consecutive run-year numbers and new catalog URIs."""
        s = self.settings
        route = f"{s.repository}/accessions"

        def build() -> DataFrame:
            valid = self.accession_state.where(F.col("acc_pending") & (F.size("acc_violations") == 0))
            seq = F.lit(self.run_high_water) + F.col("rank")
            return sequence_numbers(valid.select("akey", "accession_url", "trigger_order"), ["trigger_order"], name="rank").select(
                "akey", "accession_url", seq.cast("int").alias("seq"),
                F.concat(F.lit(f"{s.run_year}:"), F.format_string("%03d", seq)).alias("accession_number"),
                F.concat(F.lit(route + "/"), (F.lit(self.last_numbers[route]) + F.col("rank")).cast("string")).alias("uri"))

        return self.stored.keep("numbered_accessions", build)

    # -- package stages before the digital object ------------------------------------------------------

    @cached_property
    def deposit_stages(self) -> DataFrame:
        """Deposit packages with the first failing stage among transfer, accession, group, component."""
        return self.stored.keep("deposit_stages", self._judge_deposits)

    def _judge_deposits(self) -> DataFrame:
        st = self.enriched.join(self.accession_state.select("akey", "acc_pending", "grp_pending", "acc_violations"), "akey", "left")
        if self.original is not None:
            first = accessions_by_key(self.original.accessions.select("url", "last_modified", "archivesspace_group_identifier")).select(
                F.col("_key").alias("akey"),
                is_pending(F.col("archivesspace_group_identifier")).alias("grp_pending_at_start"))
            st = st.join(first, "akey", "left")
        else:
            st = st.withColumn("grp_pending_at_start", F.col("grp_pending"))
        t_pending = is_pending(F.col("transfer.archivesspace_identifier"))
        f_acc = F.col("acc_pending") & (F.size("acc_violations") > 0)
        f_grp = F.coalesce(F.col("grp_pending_at_start"), F.col("grp_pending")) & F.col("transfer.bad_rights")
        f_comp = t_pending & (F.size("transfer.problems") > 0)
        stage = (F.when(F.col("enrich_error").isNotNull(), F.lit("transfer"))
                 .when(f_acc, F.lit("accession")).when(f_grp, F.lit("group"))
                 .when(f_comp, F.lit("component")))
        message = (F.when(F.col("enrich_error") == "transfer_missing",
                          F.concat(F.lit("No transfer for "), F.coalesce(F.col("identifiers.aurora_package"), F.lit("null reference"))))
                   .when(F.col("enrich_error") == "accession_missing",
                         F.concat(F.lit("No accession for "), F.coalesce(F.col("transfer.accession"), F.lit("null reference"))))
                   .when(f_acc, F.concat(F.lit("Invalid accession: "), F.array_join("acc_violations", ", ")))
                   .when(f_grp, F.lit("Invalid rights statements for the record group: bad_rights"))
                   .when(f_comp, F.concat(F.lit("Invalid transfer: "), F.array_join("transfer.problems", ", "))))
        return st.withColumns({"early_stage": stage, "early_message": message, "transfer_pending": t_pending}).drop("acc_violations")

    @cached_property
    def groups_to_build(self) -> DataFrame:
        """Pending groups of reached accessions that have a trigger package with mappable rights.

        An accession that is itself pending and invalid is never created, and neither is its group.
        """
        return self.accession_state.where(F.col("grp_pending") & F.col("group_trigger").isNotNull()
                                          & ~(F.col("acc_pending") & (F.size("acc_violations") > 0)))

    @cached_property
    def components_to_build(self) -> DataFrame:
        return self.deposit_stages.where(F.col("early_stage").isNull() & F.col("transfer_pending"))

    @cached_property
    def archival_object_uris(self) -> DataFrame:
        """New groups then new components, numbered on the archival-object route."""
        route = f"{self.settings.repository}/archival_objects"

        def build() -> DataFrame:
            groups = self.groups_to_build.select(F.lit(0).alias("kind_rank"), F.col("group_order").alias("ord"),
                                                 F.col("akey").alias("record_key"))
            comps = self.components_to_build.select(F.lit(1).alias("kind_rank"), trigger_order().alias("ord"),
                                                    F.col("identifier").alias("record_key"))
            return assign_route_uris(groups.unionByName(comps), ["kind_rank", "ord"], route, self.last_numbers[route])

        return self.stored.keep("archival_object_uris", build)

    @cached_property
    def group_uris(self) -> DataFrame:
        """Per reached accession key: the group URI after this run (existing or new)."""
        new = (self.archival_object_uris.where(F.col("kind_rank") == 0)
               .select(F.col("record_key").alias("akey"), F.col("uri").alias("new_group_uri")))
        return (self.accession_state.join(new, "akey", "left")
                .select("akey", F.when(F.col("grp_pending"), F.col("new_group_uri"))
                        .otherwise(F.col("archivesspace_group_identifier")).alias("group_uri")))

    @cached_property
    def accession_uris(self) -> DataFrame:
        new = self.numbered_accessions.select("akey", F.col("uri").alias("_new"), "accession_number")
        return (self.accession_state.join(new, "akey", "left")
                .select("akey", F.when(F.col("acc_pending"), F.col("_new")).otherwise(F.col("archivesspace_identifier"))
                        .alias("accession_uri"), "accession_number"))

    # -- all packages: the digital-object stage --------------------------------------------------------

    @cached_property
    def stages(self) -> DataFrame:
        """One row per current package with its stage, message, component and digital-object inputs.

        Every output of the run reads this one table.
        """
        return self.stored.keep("stages", self._judge_packages)

    def _judge_packages(self) -> DataFrame:
        new_comp = (self.archival_object_uris.where(F.col("kind_rank") == 1)
                    .select(F.col("record_key").alias("identifier"), F.col("uri").alias("new_component_uri")))
        dep = (self.deposit_stages.join(new_comp, "identifier", "left")
               .join(self.group_uris, "akey", "left")
               .join(self.accession_uris, "akey", "left"))
        common = ["identifier", "origin", "is_deposit", "created_time", "identifiers", "bad_rights", "rights_count"]
        dep = dep.select(
            *common, "early_stage", "early_message", "akey",
            F.col("transfer.url").alias("transfer_url"),
            F.col("transfer.process_status").alias("transfer_status"),
            F.col("accession.url").alias("accession_url"),
            F.col("accession.resource").alias("resource_uri"),
            "accession_uri", "group_uri",
            F.when(F.col("transfer_pending"), F.col("new_component_uri"))
            .otherwise(F.col("transfer.archivesspace_identifier")).alias("component_ref"),
            (F.col("transfer_pending") & F.col("new_component_uri").isNotNull()).alias("component_new"),
            F.col("transfer.title").alias("new_component_title"),
            F.col("transfer.rights_count").alias("new_component_rights"),
        )
        others = self.current.where(~F.col("is_deposit")).select(
            *common, F.col("identifiers.archivesspace_archival_object").alias("component_ref"), F.lit(False).alias("component_new"))
        allp = dep.unionByName(others, allowMissingColumns=True)
        allp = storage_lookup(allp, self.tables.stored_packages, F.col("identifiers.archivematica_uuid"))
        allp = component_lookup(allp, self.tables.catalog_components,
                                F.when(~F.col("component_new"), F.col("component_ref")))
        if self.original is not None:
            # Rights a component had before earlier micro-batches backfilled any.
            start = self.original.catalog_components.select(
                F.col("uri").alias("_start_uri"),
                F.size(F.coalesce(F.col("rights_statements"), F.array())).alias("_start_rights"))
            allp = allp.join(start, allp["catalog_component_uri"] == start["_start_uri"], "left").drop("_start_uri")
            rights_at_start = F.coalesce(F.col("_start_rights"), F.col("catalog_rights_count"))
        else:
            rights_at_start = F.col("catalog_rights_count")
        comp_exists = F.col("component_new") | F.col("catalog_component_uri").isNotNull()
        rights_block = (~F.col("is_deposit") & F.col("catalog_component_uri").isNotNull()
                        & (rights_at_start == 0) & F.col("bad_rights"))
        do_fail = F.col("storage_problem").isNotNull() | ~comp_exists | rights_block
        do_msg = (F.when(F.col("storage_problem") == "no_uuid", F.lit("Package has no preservation UUID"))
                  .when(F.col("storage_problem") == "storage_missing",
                        F.concat(F.lit("No stored package "), F.col("_uuid")))
                  .when(F.col("storage_problem") == "storage_error",
                        F.concat(F.lit("Storage lookup failed with error code "), F.col("_error_code").cast("string")))
                  .when(~comp_exists, F.concat(F.lit("Component not found: "),
                                               F.coalesce(F.col("component_ref"), F.lit("null reference"))))
                  .when(rights_block, F.lit("Invalid rights statements for the component: bad_rights")))
        early = F.col("early_stage").isNotNull()
        stage = F.when(early, F.col("early_stage")).when(do_fail, F.lit("digital_object"))
        message = F.when(early, F.col("early_message")).when(do_fail, do_msg)
        component_uri = F.when(~early, F.when(F.col("component_new"), F.col("component_ref"))
                               .otherwise(F.col("catalog_component_uri")))
        title = F.when(F.col("component_new"), F.col("new_component_title")).otherwise(F.col("catalog_display_string"))
        return allp.select(
            F.col("identifier").alias("package_id"), "origin", "is_deposit", "created_time", "rights_count", "akey",
            "transfer_url", "transfer_status", "accession_url", "resource_uri", "accession_uri", "group_uri",
            component_uri.alias("component_uri"), "component_new", "new_component_rights", "stored_uri",
            title.alias("display_title"), stage.alias("stage"), message.alias("message"),
            F.when(stage.isNull(), F.lit("SUCCESS")).otherwise(F.lit("FAILURE")).alias("outcome"),
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.stages.select("package_id", "outcome", "stage", "is_deposit", "component_uri")

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.stages.where(F.col("stage").isNotNull()).select("package_id", "stage", "message")

    # -- agents -------------------------------------------------------------------------------------

    @cached_property
    def created_mentions(self) -> DataFrame:
        """Mentions of the records this run creates (validated first, so no orphan agents)."""
        return self.stored.keep("created_mentions", self._find_mentions)

    def _find_mentions(self) -> DataFrame:
        named = self.tables.accessions.select("url", "last_modified", "creators", "organization")
        accs, grps = (whole_records(named, keys.select(F.col("accession_url").alias("url")), "last_modified")
                      for keys in (self.numbered_accessions, self.groups_to_build))
        names = F.struct("metadata.record_creators", "metadata.source_organization").alias("metadata")
        comps = whole_records(self.tables.transfers.select("url", "modified_time", names),
                              self.components_to_build.select("transfer.url"), "modified_time")
        return ag.agent_mentions_of(accs, grps, comps)

    @cached_property
    def agent_resolution(self) -> DataFrame:
        """(type, name) -> agent URI for every valid mention of created records; new agents numbered."""
        s = self.settings

        def build() -> DataFrame:
            mentions = self.created_mentions.where(F.col("name").isNotNull())
            resolved = ag.resolve_agents(mentions, self.tables.catalog_agents, s.as_of, s.recent_agent_seconds)
            known = resolved.where(F.col("tier") != "none")
            new = ag.assign_agent_uris(resolved.where(F.col("tier") == "none").select("type", "name"),
                                       self.tables.catalog_agents)
            return (known.select("type", "name", "tier", "agent_uri")
                    .unionByName(new.select("type", "name", F.lit("new").alias("tier"), "agent_uri")))

        return self.stored.keep("agent_resolution", build)

    @cached_property
    def new_agent_records(self) -> DataFrame:
        new = self.agent_resolution.where(F.col("tier") == "new")
        built = ag.build_agents(new.select("type", "name"))
        return built.join(new.select("type", "name", "agent_uri"), ["type", "name"])

    @cached_property
    def linked_agents(self) -> DataFrame:
        return self.stored.keep("linked_agents", lambda: ag.link_agents(self.created_mentions, self.agent_resolution))

    @cached_property
    def links_to_new_agents(self) -> DataFrame:
        """Mentions in created records whose agent this run created; ``caused`` marks the one met first for each agent.

        Packages are met in arrival order, and of each the accession it triggers, the group it seeds, its component.
        """
        def met(keys: DataFrame, kind: str, url: str, order) -> DataFrame:
            return keys.groupBy(F.lit(kind).alias("kind"), F.col(url).alias("url")).agg(F.min(order).alias("met"))

        orders = (met(self.accession_state, "accession", "accession_url", F.col("trigger_order"))
                  .union(met(self.groups_to_build, "group", "accession_url", F.col("group_order")))
                  .union(met(self.components_to_build, "component", "transfer.url", trigger_order())))
        new = self.agent_resolution.where(F.col("tier") == "new").select("type", "name", "agent_uri")
        rank = F.array_position(F.array(*map(F.lit, ("accession", "group", "component"))), F.col("kind"))
        links = (self.created_mentions.join(new, ["type", "name"]).join(orders, ["kind", "url"])
                 .withColumn("place", F.struct("met", rank.alias("rank"), "pos", "url")))
        first = links.groupBy("agent_uri").agg(F.min("place").alias("first"))
        return links.join(first, "agent_uri").select("kind", "url", "pos", F.col("type").alias("agent_type"), "name", "agent_uri",
                                                     (F.col("place") == F.col("first")).alias("caused"))

    def _with_links(self, df: DataFrame, kind: str) -> DataFrame:
        return df.join(self.linked_agents.where(F.col("kind") == kind).select("url", "linked_agents"), "url", "left")

    # -- catalog records -----------------------------------------------------------------------------

    def _with_accessions(self, keys: DataFrame) -> DataFrame:
        """``keys`` with the whole accession behind ``accession_url`` as a struct."""
        keys = keys.withColumnRenamed("accession_url", "url")
        found = whole_records(self.tables.accessions, keys.select("url"), "last_modified")
        return keys.join(found.select("url", F.struct(*found.columns).alias("accession")), "url")

    @cached_property
    def built_accessions(self) -> DataFrame:
        """New catalog accessions (``record``) beside the deposit accessions they come from."""
        df = self._with_links(self._with_accessions(self.numbered_accessions), "accession")
        return df.select("akey", "accession", rec.accession_record("accession", self.settings).alias("record"))

    @cached_property
    def accession_records(self) -> DataFrame:
        return self.built_accessions.select("akey", "record")

    @cached_property
    def built_groups(self) -> DataFrame:
        """New record groups beside their accession and the rights of their trigger package."""
        keys = (self.groups_to_build.select("akey", "accession_url", "group_trigger")
                .join(self.group_uris.withColumnRenamed("group_uri", "uri"), "akey")
                .join(self.enriched_ok.select(F.col("identifier").alias("group_trigger"), F.col("transfer.url").alias("_t")), "group_trigger"))
        rights = whole_records(self.tables.transfers.select("url", "modified_time", "rights_statements"),
                               keys.select(F.col("_t").alias("url")), "modified_time")
        keys = keys.join(rights.select(F.col("url").alias("_t"), F.col("rights_statements").alias("trigger_rights")), "_t").drop("_t")
        df = self._with_links(self._with_accessions(keys), "group")
        return df.select("akey", "group_trigger", "accession", "trigger_rights",
                         rec.group_record("accession", F.col("trigger_rights"), self.settings).alias("record"))

    @cached_property
    def group_records(self) -> DataFrame:
        return self.built_groups.select("akey", "group_trigger", "record")

    def _component_keys(self) -> DataFrame:
        """Keys, references and the new URI of each component to build."""
        new_comp = (self.archival_object_uris.where(F.col("kind_rank") == 1)
                    .select(F.col("record_key").alias("identifier"), "uri"))
        return (self.components_to_build.select("identifier", "identifiers", "akey", F.col("transfer.url").alias("url"),
                                                F.col("accession.resource").alias("resource_uri"))
                .join(new_comp, "identifier").join(self.group_uris, "akey", "left"))

    def _build_components(self, keys: DataFrame, *more: str) -> DataFrame:
        """The component of each of ``keys`` beside its transfer and the columns ``more`` of its key."""
        pending = self.tables.transfers.where(is_pending(F.col("archivesspace_identifier")))
        found = whole_records(pending, keys.select("url"), "modified_time")
        df = self._with_links(keys.join(found.select("url", F.struct(*found.columns).alias("transfer")), "url"), "component")
        return df.select(F.col("identifier").alias("package_id"), "transfer", *more,
                         rec.component_record("transfer", self.settings).alias("record"))

    @cached_property
    def built_components(self) -> DataFrame:
        """New file components beside the transfers they come from."""
        return self._build_components(self._component_keys())

    @cached_property
    def component_records(self) -> DataFrame:
        return self.built_components.select("package_id", "record")

    @cached_property
    def digital_objects(self) -> DataFrame:
        """One new digital object per successful package, numbered on the digital-object route."""
        s = self.settings
        route = f"{s.repository}/digital_objects"

        def build() -> DataFrame:
            cand = self.stages.where(F.col("outcome") == "SUCCESS").select(
                F.col("package_id").alias("identifier"), "origin", "created_time", "component_uri", "is_deposit",
                "rights_count", "new_component_rights", F.col("display_title").alias("title"), "stored_uri")
            return assign_route_uris(cand, [trigger_order()], route, self.last_numbers[route])

        # What follows from the other columns is neither sorted nor stored with them.
        return self.stored.keep("digital_objects", build).withColumns({
            "publish": is_published(F.col("origin")), "ord": trigger_order(),
            "file_versions": rec.file_versions(F.col("stored_uri"), F.col("origin"), F.col("component_uri"), s)})

    @cached_property
    def digital_object_records(self) -> DataFrame:
        return self.digital_objects.select(F.col("identifier").alias("package_id"),
                                           rec.digital_object_record(self.settings).alias("record"))

    @cached_property
    def component_updates(self) -> DataFrame:
        """Per component receiving new digital objects: appended instances and backfilled rights.

        Counts are partial aggregates; the appended instance list is collected per component, which is
        the list the updated component record itself must hold.
        """
        return self.stored.keep("component_updates", self._update_components)

    def _update_components(self) -> DataFrame:
        dos = self.digital_objects
        instance = lambda uri: F.struct(F.lit("digital_object").alias("instance_type"), F.lit("instance").alias("jsonmodel_type"),
                                        F.struct(uri.alias("ref")).alias("digital_object"))
        with_rights = ~F.col("is_deposit") & (F.col("rights_count") > 0)
        agg = dos.groupBy("component_uri").agg(
            F.count(F.lit(1)).cast("int").alias("instances_added"),
            F.array_sort(F.collect_list(F.struct("ord", "uri"))).alias("_new"),
            F.min_by(F.struct("identifier", "rights_count"), F.when(with_rights, F.col("ord"))).alias("_source"),
            F.max("new_component_rights").alias("_made_with"),
        )
        comps = self.tables.catalog_components.select(
            "uri", F.size(F.coalesce("instances", F.array())).alias("_instances"),
            F.size(F.coalesce("rights_statements", F.array())).alias("_rights"))
        joined = agg.join(comps, agg["component_uri"] == comps["uri"], "left")
        # A component that the run made has the rights it was made with.
        own_rights = F.coalesce("_rights", "_made_with", F.lit(0))
        backfill = (own_rights == 0) & F.col("_source").isNotNull()
        return joined.select(
            "component_uri", "instances_added",
            (F.coalesce("_instances", F.lit(0)) + F.col("instances_added")).cast("int").alias("instance_count"),
            backfill.alias("rights_backfilled"),
            F.when(backfill, F.col("_source.rights_count")).otherwise(own_rights).cast("int").alias("rights_count"),
            F.col("uri").isNotNull().alias("component_exists"),
            F.transform("_new", lambda e: instance(e["uri"])).alias("new_instances"),
            F.when(backfill, F.col("_source.identifier")).alias("rights_package"),
        )

    @cached_property
    def created_components(self) -> DataFrame:
        """The new component records as they are stored: with the digital objects this run made for them.

        The objects are joined to the keys, so that the records themselves are shuffled once only.
        """
        made = self.component_updates.select(F.col("component_uri").alias("uri"), "new_instances")
        new = self._build_components(self._component_keys().join(made, "uri", "left"), "new_instances")
        return new.select("package_id", F.col("record").withField(
            "instances", F.coalesce("new_instances", "record.instances")).alias("record"))

    @cached_property
    def updates_without_target(self) -> DataFrame:
        """Component updates whose component neither exists nor was made in this run."""
        made = self.archival_object_uris.select(F.col("uri").alias("component_uri"))
        return (self.component_updates.where(~F.col("component_exists")).join(made, "component_uri", "left_anti")
                .select("component_uri", "instances_added", "new_instances"))

    @cached_property
    def updated_components(self) -> DataFrame:
        """Existing catalog components rewritten with appended instances and backfilled rights.

        Every other field, ``lock_version`` included, is kept.
        """
        comps = self.tables.catalog_components
        upd = self.component_updates.where(F.col("component_exists"))
        # Rights are taken from current records of other origins that have some; no other rows are compared.
        givers = upd.where("rights_package IS NOT NULL").select(F.col("rights_package").alias("identifier")).distinct()
        able = self._packages.where(~is_deposit(F.col("origin")) & (F.size("rights_statements") > 0))
        rights = current_records(able.join(givers, "identifier", "left_semi"), ["rights_statements"]).select(
            F.col("identifier").alias("rights_package"), F.col("rights_statements").alias("_given"))
        upd = upd.join(rights, "rights_package", "left")
        j = comps.join(upd, comps["uri"] == upd["component_uri"], "inner")
        mapped = catalog_rights(map_rights_statements(F.col("_given")))
        return j.select(*[
            (F.concat(F.coalesce(comps["instances"], F.array()), F.col("new_instances")).alias("instances")
             if c == "instances" else
             F.when(F.col("rights_backfilled"), mapped).otherwise(comps["rights_statements"]).alias("rights_statements")
             if c == "rights_statements" else comps[c])
            for c in comps.columns
        ])

    # -- write-backs and events ------------------------------------------------------------------------

    @cached_property
    def accession_writeback(self) -> DataFrame:
        s = self.settings
        acc = self.tables.accessions
        new_acc = self.numbered_accessions.select(F.col("accession_url").alias("_u"), F.col("uri").alias("_new_uri"),
                                                  F.col("accession_number").alias("_num"))
        new_grp = (self.groups_to_build.select("akey", F.col("accession_url").alias("_gu")).join(self.group_uris, "akey")
                   .select("_gu", F.col("group_uri").alias("_g")))
        j = acc.join(new_acc, acc["url"] == new_acc["_u"], "left").join(new_grp, acc["url"] == new_grp["_gu"], "left")
        aw = F.col("_u").isNotNull()
        gw = F.col("_gu").isNotNull()
        cols = []
        for c in acc.columns:
            if c == "archivesspace_identifier":
                cols.append(F.when(aw, F.col("_new_uri")).otherwise(acc[c]).alias(c))
            elif c == "accession_number":
                cols.append(F.when(aw, F.col("_num")).otherwise(acc[c]).alias(c))
            elif c == "process_status":
                cols.append(F.when(aw, F.lit(s.accession_started_status)).otherwise(acc[c]).cast("int").alias(c))
            elif c == "archivesspace_group_identifier":
                cols.append(F.when(gw, F.col("_g")).otherwise(acc[c]).alias(c))
            else:
                cols.append(acc[c])
        return j.select(*cols, aw.alias("accession_written"), gw.alias("group_written"))

    @cached_property
    def transfer_writeback(self) -> DataFrame:
        """Transfers after the run: component ids of created components (kept even when a later stage
        fails); successful deposit packages also get the group id and the complete status."""
        s = self.settings
        tr = self.tables.transfers
        st = self.stages.where(F.col("is_deposit") & F.col("transfer_url").isNotNull())
        per = st.select(
            F.col("transfer_url").alias("_u"),
            F.when(F.col("component_new"), F.col("component_uri")).alias("_new_comp"),
            (F.col("outcome") == "SUCCESS").alias("_done"),
            F.col("component_uri").alias("_comp"), F.col("group_uri").alias("_grp"),
        ).groupBy("_u").agg(F.max("_new_comp").alias("_new_comp"), F.max(F.col("_done").cast("int")).alias("_done"),
                            F.max_by("_comp", F.col("_done").cast("int")).alias("_comp"),
                            F.max_by("_grp", F.col("_done").cast("int")).alias("_grp"))
        j = tr.join(per, tr["url"] == per["_u"], "left")
        done = F.coalesce(F.col("_done") == 1, F.lit(False))
        cols = []
        for c in tr.columns:
            if c == "archivesspace_identifier":
                cols.append(F.when(done, F.col("_comp")).when(F.col("_new_comp").isNotNull(), F.col("_new_comp"))
                            .otherwise(tr[c]).alias(c))
            elif c == "archivesspace_parent_identifier":
                cols.append(F.when(done, F.col("_grp")).otherwise(tr[c]).alias(c))
            elif c == "process_status":
                cols.append(F.when(done, F.lit(s.package_complete_status)).otherwise(tr[c]).cast("int").alias(c))
            else:
                cols.append(tr[c])
        changed = done | F.col("_new_comp").isNotNull()
        return j.select(*cols, done.alias("transfer_updated"), changed.alias("transfer_changed"))

    @cached_property
    def registry_patch(self) -> DataFrame:
        """Current registry records with final identifiers merged in for successful packages."""
        return self._judged_registry.drop("_outcome", "_stage", "_message")

    @cached_property
    def _judged_registry(self) -> DataFrame:
        """The registry after the run, each record with its outcome: events need both."""
        return self.stored.keep("registry_patch", self._patch_registry)

    def _patch_registry(self) -> DataFrame:
        st = self.stages.select(F.col("package_id").alias("identifier"), "is_deposit", "accession_url",
                                "accession_uri", "resource_uri", "group_uri", "component_uri",
                                F.col("outcome").alias("_outcome"), F.col("stage").alias("_stage"), F.col("message").alias("_message"))
        do = self.digital_objects.select("identifier", F.col("uri").alias("_do"))
        whole = current_records(self._packages)
        j = whole.join(st, "identifier", "left").join(do, "identifier", "left")
        ok = F.coalesce(F.col("_outcome") == "SUCCESS", F.lit(False))
        dep = ok & F.col("is_deposit")
        ids = F.col("identifiers")
        old_dos = F.coalesce(ids["archivesspace_digital_objects"], F.array().cast("array<string>"))

        def pick(field: str, value):
            return F.when(dep, value).otherwise(ids[field])

        final = {
            "aurora_accession": pick("aurora_accession", F.col("accession_url")),
            "archivesspace_accession": pick("archivesspace_accession", F.col("accession_uri")),
            "archivesspace_resource": pick("archivesspace_resource", F.col("resource_uri")),
            "archivesspace_group": pick("archivesspace_group", F.col("group_uri")),
            "archivesspace_archival_object": pick("archivesspace_archival_object", F.col("component_uri")),
            "archivesspace_digital_objects": F.concat(old_dos, F.array(F.col("_do"))),
        }
        merged = reduce(lambda record, name: record.withField(name, final[name]), final, ids)
        return j.select(*[F.when(ok, merged).otherwise(ids).alias(c) if c == "identifiers" else F.col(c)
                          for c in whole.columns], ok.alias("patched"), "_outcome", "_stage", "_message")

    @cached_property
    def events(self) -> DataFrame:
        """Two lifecycle events per package: STARTED, then SUCCESS or FAILURE."""
        s = self.settings
        reg = self._judged_registry
        declared = ["identifier", "origin", "title", "organization", "rights_statements", "created_time", "modified_time", "identifiers"]
        others = [c for c in reg.columns if c not in (*declared, "patched", "_outcome", "_stage", "_message")]
        body = F.to_json(F.struct(*declared, *others), {"ignoreNullFields": "false"})
        j = reg.select(F.col("identifier").alias("package_id"), F.col("_outcome").alias("outcome"), F.col("_stage").alias("stage"),
                       F.col("_message").alias("message"), body.alias("_body"))
        group = F.concat(F.lit(s.service + "-"), F.col("package_id"))
        start = F.struct(
            F.lit(1).alias("seq"), F.lit("STARTED").alias("outcome"),
            F.lit("Transformation of package data started.").alias("message"),
            F.concat(F.lit("Transformation for "), F.col("package_id"), F.lit(" started.")).alias("body"),
            F.lit("-start").alias("suffix"))
        ok = F.col("outcome") == "SUCCESS"
        end = F.struct(
            F.lit(2).alias("seq"), F.col("outcome").alias("outcome"),
            F.when(ok, F.lit("Data from package transformed and saved.")).otherwise(F.col("message")).alias("message"),
            F.when(ok, F.col("_body")).otherwise(F.concat(
                F.lit("Traceback: package "), F.col("package_id"), F.lit(" failed at stage "), F.col("stage"),
                F.lit(": "), F.col("message"))).alias("body"),
            F.when(ok, F.lit("-success")).otherwise(F.lit("-failure")).alias("suffix"))
        ev = j.select("package_id", group.alias("group_id"), F.inline(F.array(start, end)))
        return ev.select(
            "package_id", F.col("seq").cast("int").alias("seq"), "outcome", "group_id",
            F.concat(F.col("group_id"), F.col("suffix")).alias("dedup_id"),
            F.lit(s.service).alias("service"), "message", "body",
        )

    @cached_property
    def cleanup(self) -> DataFrame:
        from archivum.operators.storage import cleanup_manifest

        return cleanup_manifest(self.stages.select(F.col("package_id"), "origin", "outcome"),
                                self.tables.origin_paths, self.settings.staging_bucket)
