"""Reference SQL (DuckDB dialect) stating what jobs return, over the input tables registered as views.

Each statement is written from the job's definition, independently of its Spark expression, and the
tests compare the two. Shared fragments (current registry records, canonical URL keys, date tests) are
spelled out once here and substituted into the statements.
"""

from __future__ import annotations


def canon(x: str) -> str:
    """Canonical ``/<collection>/<id>/`` key of URL expression ``x``."""
    t = f"regexp_replace(regexp_replace({x}, '[?].*$', ''), '/+$', '')"
    p = f"string_split({t}, '/')"
    return (f"(CASE WHEN {x} IS NOT NULL AND len({p}) >= 2 AND {p}[-2] <> '' AND {p}[-1] <> '' "
            f"THEN '/' || {p}[-2] || '/' || {p}[-1] || '/' END)")


def real_date(x: str) -> str:
    """The date when ``x`` is exactly a real ``yyyy-MM-dd`` calendar date, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) END)"


def bad_date(x: str) -> str:
    return f"({x} IS NOT NULL AND {real_date(f'substr({x}, 1, 10)')} IS NULL)"


def ts(x: str) -> str:
    return f"try_cast({x} AS TIMESTAMPTZ)"


CURRENT = f"""cur AS (
    SELECT * FROM packages
    QUALIFY row_number() OVER (PARTITION BY identifier
                               ORDER BY {ts('modified_time')} DESC NULLS LAST, modified_time DESC) = 1)"""

DISTINCT_TRANSFERS = """dt AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY url ORDER BY url) = 1)"""

TRANSFER_BY_KEY = f"""tk AS (
    SELECT {canon('url')} AS tkey, * FROM transfers
    QUALIFY row_number() OVER (PARTITION BY {canon('url')}
                               ORDER BY {ts('modified_time')} DESC NULLS LAST, url) = 1)"""

ACCESSION_BY_KEY = f"""ak AS (
    SELECT {canon('url')} AS akey, * FROM accessions
    QUALIFY row_number() OVER (PARTITION BY {canon('url')}
                               ORDER BY {ts('last_modified')} DESC NULLS LAST, url) = 1)"""


def day_text(d: str) -> str:
    return f"(strftime({d}, '%Y %B ') || lpad(CAST(day({d}) AS VARCHAR), 2, ' '))"


SPLIT_ACCESSION_NUMBERS = """
SELECT url, accession_number,
       CASE WHEN len(string_split(accession_number, ':')) = 2 THEN string_split(accession_number, ':')[1] END AS id_0,
       CASE WHEN len(string_split(accession_number, ':')) = 2 THEN string_split(accession_number, ':')[2] END AS id_1,
       CASE WHEN len(string_split(accession_number, ':')) = 2
            THEN string_split(accession_number, ':')[1] || '-' || string_split(accession_number, ':')[2] END AS display,
       len(string_split(accession_number, ':')) <> 2 AS error
FROM accessions WHERE accession_number IS NOT NULL
"""

CANONICALIZE_URLS = f"""
WITH u AS (
    SELECT url AS u FROM transfers UNION SELECT accession FROM transfers UNION SELECT url FROM accessions
    UNION SELECT identifiers.aurora_package FROM packages UNION SELECT identifiers.aurora_accession FROM packages)
SELECT u AS url, {canon('u')} AS key FROM u WHERE u IS NOT NULL
"""

ACCESSION_HIGH_WATER = """
SELECT CAST(substr(identifier, 1, 4) AS INTEGER) AS year,
       CAST(max(CAST(substr(identifier, 6) AS HUGEINT)) AS INTEGER) AS high_water,
       count(*) AS identifiers
FROM catalog_accessions
WHERE regexp_full_match(identifier, '[0-9]{4}-[0-9]+')
GROUP BY 1
"""

ROUTE_BY_ORIGIN = f"""
WITH {CURRENT}
SELECT identifier, origin,
       CASE WHEN origin = 'aurora' THEN 'deposit' ELSE 'digital_object_only' END AS route,
       coalesce(origin = 'digitization', false) AS publish
FROM cur
"""

SPLIT_PENDING = f"""
WITH {DISTINCT_TRANSFERS}
SELECT 'accession' AS stage, url, coalesce(archivesspace_identifier, '') = '' AS pending,
       CASE WHEN coalesce(archivesspace_identifier, '') <> '' THEN archivesspace_identifier END AS existing_uri
FROM accessions
UNION ALL
SELECT 'group', url, coalesce(archivesspace_group_identifier, '') = '',
       CASE WHEN coalesce(archivesspace_group_identifier, '') <> '' THEN archivesspace_group_identifier END
FROM accessions
UNION ALL
SELECT 'component', url, coalesce(archivesspace_identifier, '') = '',
       CASE WHEN coalesce(archivesspace_identifier, '') <> '' THEN archivesspace_identifier END
FROM dt
"""

READ_STORAGE = """
SELECT uuid, resource_uri, package_type, error_code, error_code IS NOT NULL AS error FROM stored_packages
"""

READ_CATALOG = """
SELECT 'agent' AS kind, uri, system_mtime FROM catalog_agents
WHERE system_mtime >= TIMESTAMPTZ '2024-01-31 23:54:00+00'
UNION ALL
SELECT 'accession', uri, system_mtime FROM catalog_accessions
WHERE system_mtime >= TIMESTAMPTZ '2024-01-31 23:54:00+00'
UNION ALL
SELECT 'component', uri, system_mtime FROM catalog_components
WHERE system_mtime >= TIMESTAMPTZ '2024-01-31 23:54:00+00'
"""

STORAGE_ORPHANS = """
SELECT uuid, package_type, error_code, stored_at FROM stored_packages s
WHERE NOT EXISTS (SELECT 1 FROM packages p WHERE p.identifier = s.uuid)
  AND NOT EXISTS (SELECT 1 FROM packages p WHERE p.identifiers.archivematica_uuid = s.uuid)
"""

CLEANUP_MANIFEST = f"""
WITH {CURRENT},
k AS (SELECT identifier, upper(replace(origin, ' ', '_')) || '_TRANSFER_SOURCE_PATH' AS config_key
      FROM cur WHERE origin IS NOT NULL)
SELECT k.identifier AS package_id, 'ingest-staging' AS bucket, k.config_key,
       CASE WHEN coalesce(o.path, '') <> '' THEN o.path || '/' || k.identifier || '.tar.gz'
            ELSE k.identifier || '.tar.gz' END AS key
FROM k LEFT JOIN origin_paths o ON o.config_key = k.config_key
"""

STAGING_LEFTOVERS = f"""
WITH m AS ({CLEANUP_MANIFEST})
SELECT s.bucket, s.key, s.size_bytes, s.last_modified FROM staged_objects s
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.bucket = s.bucket AND m.key = s.key)
"""

STALLED_PACKAGES = """
SELECT service, package_id, min(sent_at) FILTER (WHERE outcome = 'STARTED') AS started_at,
       count(*) FILTER (WHERE outcome = 'STARTED') AS starts
FROM notifications GROUP BY service, package_id
HAVING count(*) FILTER (WHERE outcome = 'STARTED') > 0
   AND count(*) FILTER (WHERE outcome IN ('SUCCESS', 'FAILURE')) = 0
   AND min(sent_at) FILTER (WHERE outcome = 'STARTED') <= TIMESTAMPTZ '2024-01-31 23:00:00+00'
"""

_KEPT = """kept AS (SELECT * FROM notifications
    QUALIFY row_number() OVER (PARTITION BY dedup_id ORDER BY sent_at, message_id) = 1)"""

FAILURE_SUMMARY = f"""
WITH {_KEPT}
SELECT service, CASE WHEN message IS NULL THEN NULL
                     ELSE regexp_extract(message, '^[^\\r\\n]*') END AS reason,
       count(*) AS failures, count(DISTINCT package_id) AS packages, max(sent_at) AS last_seen
FROM kept WHERE outcome = 'FAILURE' GROUP BY 1, 2
"""

NOTIFICATION_VOLUME_HOURLY = f"""
WITH {_KEPT}
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, service, outcome,
       count(*) AS messages, count(DISTINCT package_id) AS packages
FROM kept GROUP BY 1, 2, 3
"""

PACKAGE_STATUS_REPORT = f"""
WITH {_KEPT},
d AS (SELECT service, package_id, count(*) AS deliveries FROM notifications GROUP BY 1, 2),
l AS (SELECT service, package_id, outcome AS status, sent_at AS last_sent_at, message FROM kept
      QUALIFY row_number() OVER (PARTITION BY service, package_id
              ORDER BY sent_at DESC, (outcome IN ('SUCCESS', 'FAILURE')) DESC, outcome DESC) = 1),
s AS (SELECT service, package_id, min(sent_at) AS started_at FROM kept WHERE outcome = 'STARTED' GROUP BY 1, 2)
SELECT l.service, l.package_id, l.status, l.last_sent_at, s.started_at, l.message, d.deliveries
FROM l JOIN d USING (service, package_id) LEFT JOIN s USING (service, package_id)
"""

RESUBMISSION_REPORT = f"""
WITH r AS (SELECT DISTINCT * FROM packages),
v AS (SELECT identifier, count(*) AS versions,
             arg_min(modified_time, {ts('modified_time')}) AS first_modified,
             arg_max(modified_time, {ts('modified_time')}) AS last_modified,
             arg_max(len(coalesce(identifiers.archivesspace_digital_objects, [])), {ts('modified_time')})
               AS existing_digital_objects
      FROM r GROUP BY identifier)
SELECT identifier, CAST(versions AS INTEGER) AS versions, first_modified, last_modified,
       CAST(existing_digital_objects AS INTEGER) AS existing_digital_objects
FROM v WHERE versions >= 2
"""

READ_PACKAGES = f"""
WITH {CURRENT},
req AS (SELECT DISTINCT uuid AS identifier FROM stored_packages),
ver AS (SELECT identifier, count(*) AS versions FROM (SELECT DISTINCT * FROM packages) GROUP BY 1)
SELECT req.identifier, cur.identifier IS NOT NULL AS found, cur.origin, cur.title, cur.organization,
       cur.created_time, cur.modified_time, CAST(coalesce(ver.versions, 0) AS INTEGER) AS versions
FROM req LEFT JOIN cur ON cur.identifier = req.identifier LEFT JOIN ver ON ver.identifier = req.identifier
"""

READ_DEPOSITS = f"""
SELECT 'transfer' AS kind, {canon('url')} AS canonical_key,
       arg_min(url, ({ts('modified_time')} IS NULL, -epoch_us({ts('modified_time')}), url)) AS url,
       count(*) AS rows
FROM transfers GROUP BY 2
UNION ALL
SELECT 'accession', {canon('url')},
       arg_min(url, ({ts('last_modified')} IS NULL, -epoch_us({ts('last_modified')}), url)), count(*)
FROM accessions GROUP BY 2
"""

DESCRIBE_DATES = f"""
WITH {DISTINCT_TRANSFERS},
d AS (SELECT url, {real_date('metadata.date_start')} AS s, {real_date('metadata.date_end')} AS e FROM dt)
SELECT url,
       CASE WHEN s IS NULL OR e IS NULL THEN NULL WHEN e > s THEN 'inclusive' ELSE 'single' END AS date_type,
       CASE WHEN s IS NULL OR e IS NULL THEN NULL
            WHEN e > s THEN {day_text('s')} || ' - ' || {day_text('e')} ELSE {day_text('s')} END AS expression,
       CASE WHEN s IS NULL OR e IS NULL THEN NULL ELSE strftime(s, '%Y-%m-%d') END AS begin,
       CASE WHEN s IS NULL OR e IS NULL OR e <= s THEN NULL ELSE strftime(e, '%Y-%m-%d') END AS "end",
       CASE WHEN s IS NULL OR e IS NULL THEN NULL ELSE 'creation' END AS label
FROM d
"""

PARSE_PAYLOAD_OXUM = f"""
WITH {DISTINCT_TRANSFERS}
SELECT url, metadata.payload_oxum AS payload_oxum,
       CASE WHEN len(string_split(metadata.payload_oxum, '.')) = 2 THEN string_split(metadata.payload_oxum, '.')[1] END AS bytes,
       CASE WHEN len(string_split(metadata.payload_oxum, '.')) = 2 THEN string_split(metadata.payload_oxum, '.')[2] END AS files,
       coalesce(len(string_split(metadata.payload_oxum, '.')) <> 2, true) AS error
FROM dt
"""

BUILD_LANGUAGES = f"""
WITH {DISTINCT_TRANSFERS}
SELECT url, coalesce(metadata.language, []) AS lang_materials,
       CASE WHEN len(coalesce(metadata.language, [])) >= 2 THEN 'mul'
            WHEN len(coalesce(metadata.language, [])) = 1 THEN metadata.language[1] END AS language,
       len(coalesce(metadata.language, [])) = 0 AS error
FROM dt
"""

BUILD_EXTENTS = """
SELECT url, [{'number': CAST(extent_size AS VARCHAR), 'extent_type': 'bytes', 'portion': 'whole'},
             {'number': CAST(extent_files AS VARCHAR), 'extent_type': 'files', 'portion': 'whole'}] AS extents
FROM accessions
"""

SPLIT_PERSON_NAMES = f"""
WITH {DISTINCT_TRANSFERS},
c AS (SELECT unnest(metadata.record_creators) AS c FROM dt UNION ALL SELECT unnest(creators) FROM accessions),
n AS (SELECT DISTINCT c.name AS name FROM c WHERE c.type = 'person' AND c.name IS NOT NULL),
p AS (SELECT name, strpos(name, ', ') > 0 AS has_comma, strpos(name, ' ') > 0 AS has_space,
             length(name) - strpos(reverse(name), ' ,') - 1 AS comma_at,
             length(name) - strpos(reverse(name), ' ') AS space_at FROM n)
SELECT name,
       CASE WHEN has_comma THEN substr(name, 1, comma_at) WHEN has_space THEN substr(name, space_at + 2)
            ELSE name END AS primary_name,
       CASE WHEN has_comma THEN substr(name, comma_at + 3) WHEN has_space THEN substr(name, 1, space_at)
            ELSE '' END AS rest_of_name,
       'inverted' AS name_order
FROM p
"""

DUPLICATE_AGENTS_REPORT = """
WITH a AS (SELECT *, lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS folded,
                  CAST(regexp_extract(uri, '/([0-9]+)$', 1) AS BIGINT) AS n FROM catalog_agents),
t AS (SELECT type, folded, title, count(*) AS c, min(n) AS min_n, arg_min(uri, n) AS first_uri
      FROM a GROUP BY 1, 2, 3),
g AS (SELECT type, folded, sum(c) AS agents, count(*) AS titles, arg_max(first_uri, (c, -min_n)) AS keep_uri
      FROM t GROUP BY 1, 2)
SELECT type, folded AS folded_title, CAST(agents AS BIGINT) AS agents, titles, keep_uri FROM g WHERE agents >= 2
"""

_MENTIONS = f"""{DISTINCT_TRANSFERS},
m AS (
    SELECT 'accession' AS kind, url, coalesce(creators, []) || [{{'name': organization, 'type': 'organization'}}] AS l
    FROM accessions WHERE coalesce(archivesspace_identifier, '') = ''
    UNION ALL
    SELECT 'group', url, coalesce(creators, []) || [{{'name': organization, 'type': 'organization'}}]
    FROM accessions WHERE coalesce(archivesspace_group_identifier, '') = ''
    UNION ALL
    SELECT 'component', url, coalesce(metadata.record_creators, [])
           || [{{'name': metadata.source_organization, 'type': 'organization'}}]
    FROM dt WHERE coalesce(archivesspace_identifier, '') = ''),
mentions AS (SELECT kind, url, CAST(g.i AS INTEGER) AS pos, l[g.i].type AS type, l[g.i].name AS name
             FROM m, LATERAL (SELECT unnest(range(1, len(l) + 1)) AS i) g)"""

AGENT_MENTIONS = f"""
WITH {_MENTIONS}
SELECT kind, url, pos, type, name FROM mentions
"""

_RESOLVED = f"""{_MENTIONS},
pairs AS (SELECT DISTINCT type, name FROM mentions WHERE type IN ('person', 'organization', 'family')),
cand AS (
    SELECT type, title, uri, 0 AS tier FROM catalog_agents WHERE indexed
    UNION ALL
    SELECT type, title, uri, 1 FROM catalog_agents WHERE system_mtime >= TIMESTAMPTZ '2024-01-31 23:54:00+00'),
best AS (SELECT type, title, arg_min(uri, (tier, CAST(regexp_extract(uri, '/([0-9]+)$', 1) AS BIGINT), uri)) AS uri,
                min(tier) AS tier
         FROM cand GROUP BY 1, 2),
resolved AS (
    SELECT p.type, p.name, CASE b.tier WHEN 0 THEN 'indexed' WHEN 1 THEN 'recent' ELSE 'none' END AS tier,
           b.uri AS agent_uri
    FROM pairs p LEFT JOIN best b ON b.type = p.type AND b.title = p.name)"""

RESOLVE_AGENTS = f"""
WITH {_RESOLVED}
SELECT type, name, tier, agent_uri FROM resolved
"""

NEW_AGENTS = f"""
WITH {_RESOLVED}
SELECT r.type, r.name, (SELECT count(*) FROM mentions m WHERE m.type IS NOT DISTINCT FROM r.type
                                                        AND m.name IS NOT DISTINCT FROM r.name) AS mentions
FROM resolved r WHERE r.tier = 'none'
"""

BUILD_AGENTS = f"""
WITH {_MENTIONS},
p AS (SELECT DISTINCT type, name FROM mentions
      WHERE type IN ('person', 'organization', 'family') AND name IS NOT NULL),
s AS (SELECT *, strpos(name, ', ') > 0 AS has_comma, strpos(name, ' ') > 0 AS has_space,
             length(name) - strpos(reverse(name), ' ,') - 1 AS comma_at,
             length(name) - strpos(reverse(name), ' ') AS space_at FROM p)
SELECT type, name,
       CASE type WHEN 'person' THEN 'agent_person' WHEN 'organization' THEN 'agent_corporate_entity'
                 ELSE 'agent_family' END AS agent_type,
       CASE WHEN type = 'organization' THEN name
            WHEN type = 'person' THEN CASE WHEN has_comma THEN substr(name, 1, comma_at)
                                           WHEN has_space THEN substr(name, space_at + 2) ELSE name END
       END AS primary_name,
       CASE WHEN type = 'person' THEN CASE WHEN has_comma THEN substr(name, comma_at + 3)
                                           WHEN has_space THEN substr(name, 1, space_at) ELSE '' END
       END AS rest_of_name,
       CASE WHEN type = 'family' THEN name END AS family_name,
       CASE WHEN type = 'person' THEN 'inverted' END AS name_order,
       'dacs' AS rules, 'local' AS source, true AS sort_name_auto_generate
FROM s
"""

ASSIGN_URIS = f"""
WITH {_RESOLVED},
routes AS (SELECT * FROM (VALUES ('person', '/agents/people'), ('organization', '/agents/corporate_entities'),
                                 ('family', '/agents/families')) v(type, route)),
mx AS (SELECT r.route, coalesce(max(CAST(regexp_extract(a.uri, '/([0-9]+)$', 1) AS BIGINT)), 0) AS existing_max
       FROM routes r LEFT JOIN catalog_agents a ON a.uri LIKE r.route || '/%' GROUP BY 1),
n AS (SELECT routes.route, count(*) AS new_records FROM resolved JOIN routes USING (type)
      WHERE tier = 'none' GROUP BY 1)
SELECT n.route, mx.existing_max, n.new_records, mx.existing_max + 1 AS first_n,
       mx.existing_max + n.new_records AS last_n
FROM n JOIN mx USING (route)
"""

AUDIT_VOCABULARIES = f"""
WITH {DISTINCT_TRANSFERS},
c AS (SELECT url, unnest(metadata.record_creators) AS c FROM dt
      UNION ALL SELECT url, unnest(creators) FROM accessions),
v AS (SELECT c.type AS value, url FROM c)
SELECT 'creator_type' AS vocabulary, value, count(*) AS occurrences, count(DISTINCT url) AS records
FROM v WHERE value IS NULL OR value NOT IN (SELECT code FROM vocabularies WHERE name = 'creator_type')
GROUP BY value
"""

JOIN_STORED_OBJECTS = f"""
WITH {CURRENT}
SELECT c.identifier AS package_id, s.resource_uri AS stored_uri, k.uri AS component_uri,
       k.display_string,
       CASE WHEN c.identifiers.archivematica_uuid IS NULL THEN 'no_uuid'
            WHEN s.uuid IS NULL THEN 'storage_missing'
            WHEN s.error_code IS NOT NULL THEN 'storage_error'
            WHEN k.uri IS NULL THEN 'component_missing' END AS error
FROM cur c
LEFT JOIN stored_packages s ON s.uuid = c.identifiers.archivematica_uuid
LEFT JOIN catalog_components k ON k.uri = c.identifiers.archivesspace_archival_object
WHERE c.origin IS DISTINCT FROM 'aurora'
"""

ENRICH_PACKAGES = f"""
WITH {CURRENT}, {TRANSFER_BY_KEY}, {ACCESSION_BY_KEY}
SELECT c.identifier AS package_id, t.url AS transfer_url, a.url AS accession_url,
       t.metadata.title AS title, t.origin AS origin,
       CASE WHEN t.url IS NULL THEN 'transfer_missing' WHEN a.url IS NULL THEN 'accession_missing' END AS error
FROM cur c
LEFT JOIN tk t ON t.tkey = {canon('c.identifiers.aurora_package')}
LEFT JOIN ak a ON a.akey = {canon('t.accession')}
WHERE c.origin = 'aurora'
"""

REFERENCE_AUDIT = f"""
WITH {CURRENT}, {TRANSFER_BY_KEY}, {ACCESSION_BY_KEY},
dep AS (SELECT c.identifier, c.identifiers.aurora_package AS pkg, t.tkey, t.accession
        FROM cur c LEFT JOIN tk t ON t.tkey = {canon('c.identifiers.aurora_package')} WHERE c.origin = 'aurora')
SELECT identifier AS package_id, 'transfer' AS ref, pkg AS value FROM dep WHERE pkg IS NOT NULL AND tkey IS NULL
UNION ALL
SELECT identifier, 'accession', accession FROM dep
WHERE tkey IS NOT NULL AND accession IS NOT NULL AND {canon('accession')} NOT IN (SELECT akey FROM ak WHERE akey IS NOT NULL)
   OR tkey IS NOT NULL AND accession IS NOT NULL AND {canon('accession')} IS NULL
UNION ALL
SELECT identifier, 'stored', identifiers.archivematica_uuid FROM cur
WHERE identifiers.archivematica_uuid IS NOT NULL
  AND identifiers.archivematica_uuid NOT IN (SELECT uuid FROM stored_packages)
UNION ALL
SELECT identifier, 'component', identifiers.archivesspace_archival_object FROM cur
WHERE origin IS DISTINCT FROM 'aurora' AND identifiers.archivesspace_archival_object IS NOT NULL
  AND identifiers.archivesspace_archival_object NOT IN (SELECT uri FROM catalog_components)
"""

DEPOSIT_COMPONENT_PREVIEW = f"""
WITH {DISTINCT_TRANSFERS},
d AS (SELECT *, {real_date('metadata.date_start')} AS s, {real_date('metadata.date_end')} AS e,
             string_split(metadata.payload_oxum, '.') AS ox FROM dt WHERE origin = 'aurora')
SELECT url, identifier AS package_id, metadata.title AS title, 'file' AS level,
       CASE WHEN s IS NULL OR e IS NULL THEN NULL WHEN e > s THEN 'inclusive' ELSE 'single' END AS date_type,
       CASE WHEN s IS NULL OR e IS NULL THEN NULL
            WHEN e > s THEN {day_text('s')} || ' - ' || {day_text('e')} ELSE {day_text('s')} END AS date_expression,
       CASE WHEN len(ox) = 2 THEN ox[1] END AS extent_bytes,
       CASE WHEN len(ox) = 2 THEN ox[2] END AS extent_files,
       CASE WHEN len(coalesce(metadata.language, [])) >= 2 THEN 'mul'
            WHEN len(coalesce(metadata.language, [])) = 1 THEN metadata.language[1] END AS language
FROM d
"""

BACKFILL_RIGHTS = f"""
WITH {CURRENT},
p AS (SELECT c.*, c.identifiers.archivesspace_archival_object AS component_uri,
             len(coalesce(c.rights_statements, [])) AS n_rights
      FROM cur c WHERE c.origin IS DISTINCT FROM 'aurora'),
g AS (SELECT component_uri, count(*) AS packages,
             arg_min(identifier, ({ts('created_time')}, identifier)) FILTER (WHERE n_rights > 0) AS source_package,
             arg_min(n_rights, ({ts('created_time')}, identifier)) FILTER (WHERE n_rights > 0) AS source_count
      FROM p GROUP BY 1)
SELECT g.component_uri, g.packages, g.source_package,
       len(coalesce(k.rights_statements, [])) = 0 AND g.source_package IS NOT NULL AS backfilled,
       CAST(CASE WHEN len(coalesce(k.rights_statements, [])) = 0 AND g.source_package IS NOT NULL
                 THEN g.source_count ELSE len(coalesce(k.rights_statements, [])) END AS INTEGER) AS rights_count
FROM g JOIN catalog_components k ON k.uri = g.component_uri
"""

ATTACH_INSTANCES = f"""
WITH j AS ({JOIN_STORED_OBJECTS}),
g AS (SELECT component_uri, count(*) AS added FROM j WHERE error IS NULL GROUP BY 1)
SELECT g.component_uri, CAST(len(coalesce(k.instances, [])) AS INTEGER) AS existing, CAST(g.added AS INTEGER) AS added,
       list_transform(coalesce(k.instances, []), lambda i: i.instance_type)
         || list_transform(range(g.added), lambda x: 'digital_object') AS instance_types
FROM g JOIN catalog_components k ON k.uri = g.component_uri
"""

BUILD_EXTERNAL_IDS = f"""
WITH {CURRENT}
SELECT 'accession' AS kind, url AS record, [url] AS ids, ['aurora'] AS sources FROM accessions
UNION ALL
SELECT 'component', identifier,
       CASE WHEN coalesce(identifiers.aurora_package, '') <> ''
            THEN [identifiers.archivematica_uuid, identifiers.aurora_package] ELSE [identifiers.archivematica_uuid] END,
       CASE WHEN coalesce(identifiers.aurora_package, '') <> '' THEN ['archivematica', 'aurora']
            ELSE ['archivematica'] END
FROM cur WHERE origin = 'aurora'
"""

BUILD_NOTES = f"""
WITH {DISTINCT_TRANSFERS},
g AS (SELECT 'group' AS kind, url,
             [x FOR x IN [{{'t': 'accessrestrict', 'v': access_restrictions}}, {{'t': 'userestrict', 'v': use_restrictions}},
                          {{'t': 'scopecontent', 'v': description}}, {{'t': 'general_note', 'v': appraisal_note}}]
              IF coalesce(x.v, '') <> ''] AS n
      FROM accessions
      UNION ALL
      SELECT 'component', url,
             [x FOR x IN [{{'t': 'scopecontent', 'v': metadata.internal_sender_description}}] IF coalesce(x.v, '') <> '']
      FROM dt)
SELECT kind, url, list_transform(n, lambda x: x.t) AS note_types, list_transform(n, lambda x: x.v) AS note_texts FROM g
"""

ALL: dict[str, str] = {
    "split_accession_numbers": SPLIT_ACCESSION_NUMBERS,
    "canonicalize_urls": CANONICALIZE_URLS,
    "accession_high_water": ACCESSION_HIGH_WATER,
    "route_by_origin": ROUTE_BY_ORIGIN,
    "split_pending": SPLIT_PENDING,
    "read_storage": READ_STORAGE,
    "read_catalog": READ_CATALOG,
    "storage_orphans": STORAGE_ORPHANS,
    "cleanup_manifest": CLEANUP_MANIFEST,
    "staging_leftovers": STAGING_LEFTOVERS,
    "stalled_packages": STALLED_PACKAGES,
    "failure_summary": FAILURE_SUMMARY,
    "notification_volume_hourly": NOTIFICATION_VOLUME_HOURLY,
    "package_status_report": PACKAGE_STATUS_REPORT,
    "resubmission_report": RESUBMISSION_REPORT,
    "read_packages": READ_PACKAGES,
    "read_deposits": READ_DEPOSITS,
    "describe_dates": DESCRIBE_DATES,
    "parse_payload_oxum": PARSE_PAYLOAD_OXUM,
    "build_languages": BUILD_LANGUAGES,
    "build_extents": BUILD_EXTENTS,
    "split_person_names": SPLIT_PERSON_NAMES,
    "duplicate_agents_report": DUPLICATE_AGENTS_REPORT,
    "agent_mentions": AGENT_MENTIONS,
    "resolve_agents": RESOLVE_AGENTS,
    "new_agents": NEW_AGENTS,
    "build_agents": BUILD_AGENTS,
    "assign_uris": ASSIGN_URIS,
    "audit_vocabularies": AUDIT_VOCABULARIES,
    "join_stored_objects": JOIN_STORED_OBJECTS,
    "enrich_packages": ENRICH_PACKAGES,
    "reference_audit": REFERENCE_AUDIT,
    "deposit_component_preview": DEPOSIT_COMPONENT_PREVIEW,
    "backfill_rights": BACKFILL_RIGHTS,
    "attach_instances": ATTACH_INSTANCES,
    "build_external_ids": BUILD_EXTERNAL_IDS,
    "build_notes": BUILD_NOTES,
}


# -- public ids, validation and rights ---------------------------------------------------------------

# Base-57 digits, zero first, and the DNS name-space id (as hex) of version-5 UUIDs.
ALPHABET = "23456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"
_POWERS = "[" + ", ".join(f"{57 ** k}::UHUGEINT" for k in range(22)) + "]"


def public_id(uri: str) -> str:
    """Base-57 text of the version-5 UUID of ``uri`` (as a 128-bit unsigned number), 22 digits."""
    d = f"sha1(from_hex('{DNS_NAMESPACE_HEX}') || encode({uri}))"
    hx = (f"(substr({d}, 1, 12) || '5' || substr({d}, 14, 3) "
          f"|| lower(printf('%x', ((('0x' || substr({d}, 17, 1))::INTEGER) & 3) | 8)) || substr({d}, 18, 15))")
    limb = lambda i: f"('0x' || substr({hx}, {1 + 8 * i}, 8))::UBIGINT::UHUGEINT"
    n = (f"({limb(0)} * 79228162514264337593543950336::UHUGEINT + {limb(1)} * 18446744073709551616::UHUGEINT "
         f"+ {limb(2)} * 4294967296::UHUGEINT + {limb(3)})")
    return (f"(CASE WHEN {uri} IS NOT NULL THEN array_to_string(list_transform(range(21, -1, -1), "
            f"lambda k: substr('{ALPHABET}', CAST(({n} // ({_POWERS})[k + 1]) % 57 AS INTEGER) + 1, 1)), '') END)")


MINT_PUBLIC_IDS = f"""
SELECT uri, {public_id('uri')} AS public_id FROM catalog_components
"""

BUILD_FILE_VERSIONS = f"""
WITH j AS ({JOIN_STORED_OBJECTS.replace('c.identifier AS package_id,', 'c.identifier AS package_id, c.origin,')})
SELECT package_id,
       CASE WHEN origin = 'digitization' THEN
            [{{'file_uri': stored_uri, 'use_statement': 'aip'}},
             {{'file_uri': 'https://images.example.org/iiif/manifests/' || {public_id('component_uri')},
               'use_statement': 'iiif-manifest'}},
             {{'file_uri': 'https://images.example.org/pdf/' || {public_id('component_uri')},
               'use_statement': 'download'}}]
            ELSE [{{'file_uri': stored_uri, 'use_statement': 'aip'}}] END AS file_versions
FROM j WHERE error IS NULL
"""


def stmt_end(x: str) -> str:
    return f"(CASE WHEN lower({x}) = 'open' THEN NULL ELSE {x} END)"


def act_end(x: str) -> str:
    return f"(CASE WHEN {x} = 'open' THEN NULL ELSE {x} END)"


def bad_rights(rights: str) -> str:
    act = (f"lambda a: a IS NULL OR a.act IS NULL OR a.grant_restriction IS NULL OR {bad_date('a.start_date')} "
           f"OR {bad_date(act_end('a.end_date'))}")
    stmt = (f"lambda s: s IS NULL OR s.rights_basis IS NULL OR s.rights_granted IS NULL "
            f"OR {bad_date('s.start_date')} OR {bad_date(stmt_end('s.end_date'))} OR {bad_date('s.determination_date')} "
            f"OR len(list_filter(coalesce(s.rights_granted, []), {act})) > 0")
    return f"(len(list_filter(coalesce({rights}, []), {stmt})) > 0)"


def bad_creators(creators: str) -> str:
    return (f"(len(list_filter(coalesce({creators}, []), lambda c: c IS NULL OR c.name IS NULL OR c.type IS NULL "
            f"OR c.type NOT IN ('person', 'organization', 'family'))) > 0)")


def violations(fields: dict[str, str], dates: list[str], creators: str, rights: str) -> str:
    codes = [f"CASE WHEN {expr} IS NULL THEN 'missing:{name}' END" for name, expr in fields.items()]
    codes += [f"CASE WHEN {bad_date(fields[d])} THEN 'bad_date:{d}' END" for d in dates]
    codes.append(f"CASE WHEN {bad_creators(creators)} THEN 'bad_creator' END")
    codes.append(f"CASE WHEN {bad_rights(rights)} THEN 'bad_rights' END")
    return f"list_sort(list_distinct(list_filter([{', '.join(codes)}], lambda x: x IS NOT NULL)))"


_ACC_FIELDS = {f: f for f in ("title", "organization", "creators", "language", "accession_date", "start_date",
                              "end_date", "extent_files", "extent_size", "description", "access_restrictions",
                              "use_restrictions", "resource", "acquisition_type")}
_TR_FIELDS = {f: f"metadata.{f}" for f in ("title", "source_organization", "record_creators",
                                           "internal_sender_description", "date_start", "date_end", "language",
                                           "payload_oxum")}

ACCESSION_VIOLATIONS = violations(_ACC_FIELDS, ["accession_date", "start_date", "end_date"], "creators",
                                  "rights_statements")
TRANSFER_VIOLATIONS = violations(_TR_FIELDS, ["date_start", "date_end"], "metadata.record_creators",
                                 "rights_statements")

VALIDATE_RECORDS = f"""
WITH {DISTINCT_TRANSFERS}
SELECT 'accession' AS kind, url, {ACCESSION_VIOLATIONS} AS violations FROM accessions
WHERE coalesce(archivesspace_identifier, '') = ''
UNION ALL
SELECT 'component', url, {TRANSFER_VIOLATIONS} FROM dt WHERE coalesce(archivesspace_identifier, '') = ''
"""

NORMALIZE_OPEN_DATES = f"""
WITH {CURRENT}, {DISTINCT_TRANSFERS},
r AS (SELECT 'transfer' AS source, url AS record, rights_statements AS l FROM dt
      UNION ALL SELECT 'accession', url, rights_statements FROM accessions
      UNION ALL SELECT 'package', identifier, rights_statements FROM cur),
s AS (SELECT source, record, CAST(g.i AS INTEGER) AS spos, l[g.i] AS st
      FROM r, LATERAL (SELECT unnest(range(1, len(l) + 1)) AS i) g WHERE l IS NOT NULL),
a AS (SELECT source, record, spos, CAST(g.i AS INTEGER) AS apos, st.rights_granted[g.i] AS act
      FROM s, LATERAL (SELECT unnest(range(1, len(st.rights_granted) + 1)) AS i) g WHERE st.rights_granted IS NOT NULL)
SELECT source, record, spos, 0 AS apos, st.start_date AS start_date, st.end_date AS end_date_before,
       {stmt_end('st.end_date')} AS end_date FROM s
UNION ALL
SELECT source, record, spos, apos, act.start_date, act.end_date, {act_end('act.end_date')} FROM a
"""

_TRANSFER_STATEMENTS = f"""{DISTINCT_TRANSFERS},
s AS (SELECT url, CAST(g.i AS INTEGER) AS spos, rights_statements[g.i] AS st
      FROM dt, LATERAL (SELECT unnest(range(1, len(rights_statements) + 1)) AS i) g
      WHERE rights_statements IS NOT NULL)"""

MAP_RIGHTS_STATEMENTS = f"""
WITH {_TRANSFER_STATEMENTS}
SELECT url, spos, nullif(lower(st.rights_basis), '') AS rights_type, nullif(lower(st.other_basis), '') AS other_rights_basis,
       nullif(upper(st.jurisdiction), '') AS jurisdiction, st.copyright_status AS status, st.terms AS license_terms,
       st.statute_citation AS statute_citation, {real_date('st.start_date')} AS start_date,
       {real_date(stmt_end('st.end_date'))} AS end_date, {real_date('st.determination_date')} AS determination_date,
       [st.basis_note] AS note_content, CAST(len(coalesce(st.rights_granted, [])) AS INTEGER) AS act_count
FROM s
"""

MAP_RIGHTS_ACTS = f"""
WITH {_TRANSFER_STATEMENTS},
a AS (SELECT url, spos, CAST(g.i AS INTEGER) AS apos, st.rights_granted[g.i] AS act
      FROM s, LATERAL (SELECT unnest(range(1, len(st.rights_granted) + 1)) AS i) g WHERE st.rights_granted IS NOT NULL)
SELECT url, spos, apos, act.act AS act_type, act.grant_restriction AS restriction,
       {real_date('act.start_date')} AS start_date, {real_date(act_end('act.end_date'))} AS end_date,
       (act.start_date IS NOT NULL AND {real_date('act.start_date')} IS NULL)
         OR ({act_end('act.end_date')} IS NOT NULL AND {real_date(act_end('act.end_date'))} IS NULL) AS bad_date,
       CASE WHEN coalesce(act.granted_note, '') <> '' THEN [act.granted_note] ELSE [] END AS note_content
FROM a
"""

DECODE_RECORDS = """
WITH b AS (SELECT message_id, body, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS ok
           FROM notifications WHERE body IS NOT NULL)
SELECT message_id, NOT ok AS malformed,
       CASE WHEN ok THEN json_extract_string(body, '$.identifier') END AS identifier,
       CASE WHEN ok THEN json_extract_string(body, '$.origin') END AS origin,
       CASE WHEN ok THEN json_extract_string(body, '$.identifiers.archivematica_uuid') END AS archivematica_uuid,
       CASE WHEN NOT ok THEN body END AS raw
FROM b
"""

RIGHTS_DIVERGENCE = f"""
WITH {DISTINCT_TRANSFERS}, {ACCESSION_BY_KEY}
SELECT t.url, a.url AS accession_url,
       coalesce(t.rights_statements, []) IS NOT DISTINCT FROM coalesce(a.rights_statements, []) AS same_rights,
       CAST(len(coalesce(t.rights_statements, [])) AS INTEGER) AS transfer_statements,
       CAST(len(coalesce(a.rights_statements, [])) AS INTEGER) AS accession_statements
FROM dt t JOIN ak a ON a.akey = {canon('t.accession')}
"""

_ENRICHED = f"""{CURRENT}, {TRANSFER_BY_KEY}, {ACCESSION_BY_KEY},
e AS (SELECT c.identifier, c.created_time, c.identifiers, t.url AS t_url, t.rights_statements AS t_rights,
             t.archivesspace_identifier AS t_id, a.akey, a.url AS a_url, a.archivesspace_identifier AS a_id,
             a.archivesspace_group_identifier AS g_id, a.resource AS a_resource
      FROM cur c JOIN tk t ON t.tkey = {canon('c.identifiers.aurora_package')}
      JOIN ak a ON a.akey = {canon('t.accession')} WHERE c.origin = 'aurora')"""

FIRST_PACKAGE_PER_ACCESSION = f"""
WITH {_ENRICHED}
SELECT akey AS accession_key,
       arg_min(identifier, ({ts('created_time')}, identifier)) AS accession_trigger,
       arg_min(identifier, ({ts('created_time')}, identifier)) FILTER (WHERE NOT {bad_rights('t_rights')}) AS group_trigger,
       count(*) AS packages
FROM e GROUP BY akey
"""

_NUMBERED = f"""{_ENRICHED},
trig AS (SELECT akey, min(({ts('created_time')}, identifier)) AS ord FROM e GROUP BY akey),
hw AS (SELECT coalesce(max(CAST(substr(identifier, 6) AS HUGEINT)), 0) AS hw FROM catalog_accessions
       WHERE regexp_full_match(identifier, '[0-9]{{4}}-[0-9]+') AND substr(identifier, 1, 4) = '2024'),
cand AS (SELECT ak.akey, trig.ord FROM ak JOIN trig USING (akey)
         WHERE coalesce(ak.archivesspace_identifier, '') = '' AND len({ACCESSION_VIOLATIONS.replace('creators', 'ak.creators').replace('rights_statements', 'ak.rights_statements')}) = 0),
num AS (SELECT akey, CAST(hw.hw + row_number() OVER (ORDER BY ord) AS INTEGER) AS seq FROM cand, hw)"""

ASSIGN_ACCESSION_NUMBERS = f"""
WITH {_NUMBERED}
SELECT akey AS accession_key, seq, '2024:' || printf('%03d', seq) AS accession_number FROM num
"""

ACCESSION_NUMBERING_RUN = f"""
WITH {_NUMBERED}
SELECT akey AS accession_key, '2024:' || printf('%03d', seq) AS accession_number, '2024' AS id_0,
       printf('%03d', seq) AS id_1, 30 AS process_status FROM num
"""

MERGE_IDENTIFIERS = f"""
WITH {_ENRICHED}
SELECT identifier AS package_id, a_url AS aurora_accession, a_id AS archivesspace_accession,
       a_resource AS archivesspace_resource, g_id AS archivesspace_group, t_id AS archivesspace_archival_object,
       CAST(len(coalesce(identifiers.archivesspace_digital_objects, [])) + 1 AS INTEGER) AS digital_object_count
FROM e WHERE coalesce(a_id, '') <> '' AND coalesce(g_id, '') <> '' AND coalesce(t_id, '') <> ''
"""

_LATEST_TRANSFER = f"""{DISTINCT_TRANSFERS},
lt AS (SELECT * FROM dt QUALIFY row_number() OVER (PARTITION BY identifier
                                                    ORDER BY {ts('modified_time')} DESC NULLS LAST, url) = 1)"""

PATCH_RECORDS = f"""
WITH {CURRENT}, {_LATEST_TRANSFER}
SELECT c.identifier, lt.identifier IS NOT NULL AS patched,
       CASE WHEN lt.identifier IS NOT NULL THEN lt.url ELSE c.identifiers.aurora_package END AS aurora_package,
       CASE WHEN lt.identifier IS NOT NULL THEN lt.archivesspace_identifier
            ELSE c.identifiers.archivesspace_archival_object END AS archivesspace_archival_object
FROM cur c LEFT JOIN lt ON lt.identifier = c.identifier
"""

REPLACE_RECORDS = f"""
WITH {CURRENT}, {_LATEST_TRANSFER}
SELECT coalesce(c.identifier, lt.identifier) AS identifier,
       c.identifier IS NOT NULL AND lt.identifier IS NOT NULL AS replaced,
       c.identifier IS NULL AS orphan,
       CASE WHEN lt.identifier IS NOT NULL THEN lt.origin ELSE c.origin END AS origin,
       CASE WHEN lt.identifier IS NOT NULL THEN lt.metadata.title ELSE c.title END AS title
FROM cur c FULL OUTER JOIN lt ON lt.identifier = c.identifier
"""

ALL.update({
    "mint_public_ids": MINT_PUBLIC_IDS,
    "build_file_versions": BUILD_FILE_VERSIONS,
    "validate_records": VALIDATE_RECORDS,
    "normalize_open_dates": NORMALIZE_OPEN_DATES,
    "map_rights_statements": MAP_RIGHTS_STATEMENTS,
    "map_rights_acts": MAP_RIGHTS_ACTS,
    "decode_records": DECODE_RECORDS,
    "rights_divergence": RIGHTS_DIVERGENCE,
    "first_package_per_accession": FIRST_PACKAGE_PER_ACCESSION,
    "assign_accession_numbers": ASSIGN_ACCESSION_NUMBERS,
    "accession_numbering_run": ACCESSION_NUMBERING_RUN,
    "merge_identifiers": MERGE_IDENTIFIERS,
    "patch_records": PATCH_RECORDS,
    "replace_records": REPLACE_RECORDS,
})

DEDUP_EVENTS = """
WITH RECURSIVE o AS (
    SELECT message_id, dedup_id, sent_at,
           row_number() OVER (PARTITION BY dedup_id ORDER BY sent_at, message_id) AS rn
    FROM notifications),
chain AS (
    SELECT dedup_id, rn, message_id, true AS kept, sent_at AS last_kept FROM o WHERE rn = 1
    UNION ALL
    SELECT o.dedup_id, o.rn, o.message_id, o.sent_at - c.last_kept >= INTERVAL 5 MINUTE,
           CASE WHEN o.sent_at - c.last_kept >= INTERVAL 5 MINUTE THEN o.sent_at ELSE c.last_kept END
    FROM chain c JOIN o ON o.dedup_id = c.dedup_id AND o.rn = c.rn + 1)
SELECT n.message_id, n.dedup_id, n.package_id, n.outcome, n.sent_at
FROM chain JOIN notifications n USING (message_id) WHERE chain.kept
"""

ALL["dedup_events"] = DEDUP_EVENTS

INGEST_TURNAROUND = f"""
WITH {_KEPT},
s AS (SELECT service, package_id, min(sent_at) AS b FROM kept WHERE outcome = 'STARTED' GROUP BY ALL),
p AS (SELECT service, outcome, b, epoch_us(sent_at) - epoch_us(b) AS d FROM kept JOIN s USING (service, package_id)
      WHERE outcome IN ('SUCCESS', 'FAILURE') AND sent_at >= b
      QUALIFY row_number() OVER (PARTITION BY service, package_id ORDER BY sent_at, outcome DESC) = 1)
SELECT service, CAST(date_trunc('month', b AT TIME ZONE 'UTC') AS DATE) AS month, outcome, count(*) AS packages,
       quantile_disc(d, 0.5) / 1e6 AS median_seconds, quantile_disc(d, 0.95) / 1e6 AS p95_seconds, max(d) / 1e6 AS max_seconds
FROM p GROUP BY 1, 2, 3
"""

RESTRICTION_REVIEW = f"""
WITH {CURRENT}, {TRANSFER_BY_KEY},
r AS (SELECT identifier, rights_statements AS l FROM cur WHERE origin IS DISTINCT FROM 'aurora'
      UNION ALL SELECT cur.identifier, tk.rights_statements FROM cur
      JOIN tk ON {canon('cur.identifiers.aurora_package')} = tk.tkey WHERE cur.origin = 'aurora'),
s AS (SELECT identifier, unnest(l) AS st FROM r),
a AS (SELECT identifier, unnest(st.rights_granted) AS g FROM s),
e AS (SELECT identifier, g.act AS act, {act_end('g.end_date')} AS e FROM a
      WHERE g.grant_restriction IN ('disallow', 'conditional') AND g.act IS NOT NULL),
x AS (SELECT identifier AS package_id, act, count(*) AS restrictions, max({real_date('substr(e, 1, 10)')}) AS latest,
             CASE WHEN bool_or({bad_date('e')}) THEN 'unreadable' WHEN bool_or(e IS NULL) THEN 'open_ended' END AS doubt
      FROM e GROUP BY 1, 2)
SELECT package_id, act, restrictions,
       coalesce(doubt, CASE WHEN latest >= DATE '2024-02-01' THEN 'in_force' ELSE 'lapsed' END) AS state,
       CASE WHEN doubt IS NULL THEN latest END AS restricted_until
FROM x
"""

ALL |= {"ingest_turnaround": INGEST_TURNAROUND, "restriction_review": RESTRICTION_REVIEW}
