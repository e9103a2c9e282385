"""DuckDB reference queries over the dataset's tables, used by the tests to verify each batch job's output."""

from leadflow.functions.sql import (
    CRM_LINK,
    IS_COMPLETE_COMPANY,
    IS_PERSON,
    SUCCEEDED,
    amount_text,
    canonical_link,
    company_key,
    email_domain,
    first_name,
    last_name,
    strip,
)
from leadflow.plans.enrich import PATCH_PROPERTIES
from leadflow.sources.dataset import TABLES
from leadflow.sources.sql import (
    WITH_ENTRIES,
    WITH_LISTED_POSTS,
    WITH_ORGANIZATIONS,
    WITH_RECORDS,
    entry_property_sql,
)

_CONTACT_COLUMNS = "source_user_id, name, occupation, profile_link, degree, company_url, post_id, reaction_type, platform, company_id"


def with_built_tables(reactions: str, within: str = "1") -> str:
    """Return the ``companies``, ``contacts`` and ``posts`` CTEs built from ``reactions``."""
    return f"""{WITH_LISTED_POSTS},
attached AS (SELECT * FROM {reactions} LEFT JOIN listed_posts USING (post_url)),
companies AS (
    SELECT *, {company_key("company_name")} AS company_id FROM attached WHERE {IS_COMPLETE_COMPANY}
    QUALIFY row_number() OVER (PARTITION BY {within}, company_url ORDER BY seq) = 1
),
contacts AS (
    SELECT * FROM attached
    QUALIFY row_number() OVER (PARTITION BY {within}, profile_link ORDER BY seq) = 1
        AND seq NOT IN (SELECT seq FROM companies)
),
posts AS (SELECT * FROM attached QUALIFY row_number() OVER (PARTITION BY {within}, post_url ORDER BY seq) = 1)"""


def _lacks(table: str, key: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM stored_{table} s WHERE s.{key} IS NOT DISTINCT FROM {table}.{key})"


def _or_fallback(field: str, value: str, fallback: str) -> str:
    return f"CASE WHEN json_exists(organization, '$.{field}') THEN {value} ELSE '{fallback}' END"


_WITH_APPENDED = f"""{with_built_tables("engagements")},
appended AS (
    SELECT 'contacts' AS table_name, seq, profile_link AS row_key, name AS label, post_id
    FROM contacts WHERE {_lacks("contacts", "profile_link")}
    UNION ALL
    SELECT 'companies', seq, company_id, company_name, NULL FROM companies WHERE {_lacks("companies", "company_id")}
    UNION ALL
    SELECT 'posts', seq, post_url, post_name, post_id FROM posts WHERE {_lacks("posts", "post_url")}
)"""

_WITH_ORDERED_RECORDS = f"""{WITH_RECORDS},
ordered AS (SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS seq FROM records)"""

_WITH_LEADS = f"""
leads AS (
    SELECT * FROM stored_contacts LEFT JOIN (SELECT post_id, post_name FROM stored_posts) USING (post_id)
    QUALIFY row_number() OVER (PARTITION BY profile_link ORDER BY post_name, {_CONTACT_COLUMNS}) = 1
)"""

_WITH_NEW_LEADS = f"""{WITH_ENTRIES}, {_WITH_LEADS},
known AS (
    SELECT coalesce({strip(entry_property_sql("hs_linkedin_url"))}, '') AS profile_link FROM entries WHERE list_id = '246'
),
new_leads AS (SELECT * FROM leads ANTI JOIN known USING (profile_link))"""

ATTACH_POSTS = """
SELECT seq, link_seq, e.* EXCLUDE (seq, export_date, scraped_at),
    id AS post_id, post AS post_name, 'LinkedIn' AS platform
FROM engagements e LEFT JOIN post_links ON link = post_url
"""

INCREMENTAL_DELTA = f"""
WITH {_WITH_APPENDED}
SELECT table_name, CASE table_name WHEN 'companies' THEN company_url ELSE row_key END AS url, label,
    CASE table_name WHEN 'companies' THEN row_key ELSE post_id END AS ref_id
FROM appended JOIN engagements USING (seq)
"""

INGEST_ENGAGEMENTS = f"WITH {_WITH_APPENDED} SELECT * FROM appended"

INGEST_EXPORT_FILES = f"""
WITH {_WITH_ORDERED_RECORDS}, {with_built_tables("(SELECT * FROM ordered WHERE platform = 'LinkedIn')")}
SELECT 'contacts' AS table_name, profile_link AS url, name AS label, post_id AS ref_id, file_id FROM contacts
UNION ALL SELECT 'companies', company_url, company_name, company_id, file_id FROM companies
UNION ALL SELECT 'posts', post_url, post_name, post_id, file_id FROM posts
"""

INGEST_RESTART = f"""
WITH {_WITH_APPENDED},
final AS (
    SELECT table_name, row_key, true AS is_new FROM appended
    UNION ALL SELECT 'contacts', profile_link, false FROM stored_contacts
    UNION ALL SELECT 'companies', company_id, false FROM stored_companies
    UNION ALL SELECT 'posts', post_url, false FROM stored_posts
)
SELECT table_name,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new AND table_name = 'contacts') AS loaded_first,
    count(*) FILTER (is_new AND table_name <> 'contacts') AS loaded_second,
    count(is_new) AS rows_after,
    count(DISTINCT [row_key]) FILTER (is_new IS NOT NULL) AS keys_after
FROM (VALUES ('contacts'), ('companies'), ('posts')) names(table_name) LEFT JOIN final USING (table_name)
GROUP BY table_name
"""

INGEST_DAILY_REPLAY = f"""
WITH {with_built_tables("engagements", within="export_date")},
offered AS (
    SELECT 'contacts' AS table_name, profile_link AS row_key, export_date FROM contacts
    UNION ALL SELECT 'companies', company_id, export_date FROM companies
    UNION ALL SELECT 'posts', post_url, export_date FROM posts
),
loaded AS (SELECT * FROM offered QUALIFY rank() OVER (PARTITION BY table_name, row_key ORDER BY export_date) = 1)
SELECT export_date, any_value(rows_read) AS rows_read,
    count(*) FILTER (table_name = 'contacts') AS contacts_loaded,
    count(*) FILTER (table_name = 'companies') AS companies_loaded,
    count(*) FILTER (table_name = 'posts') AS posts_loaded
FROM (SELECT export_date, count(*) AS rows_read FROM engagements GROUP BY ALL) LEFT JOIN loaded USING (export_date)
GROUP BY export_date
"""

STACK_PLATFORMS = f"""
WITH {_WITH_ORDERED_RECORDS}, {with_built_tables("ordered", within="platform")}
SELECT platform, profile_link, file_id, name, occupation, degree, post_url, reaction_type FROM contacts
"""

DAILY_RUN_FROM_FILES = f"""
WITH {_WITH_ORDERED_RECORDS}, {with_built_tables("ordered", within="platform")}, {_WITH_NEW_LEADS},
appended AS (
    SELECT 'contacts' AS target, profile_link AS url, platform, file_id
    FROM contacts WHERE {_lacks("contacts", "profile_link")}
    UNION ALL SELECT 'companies', company_url, platform, file_id
    FROM companies WHERE {_lacks("companies", "company_id")}
    UNION ALL SELECT 'posts', post_url, platform, file_id FROM posts WHERE {_lacks("posts", "post_url")}
)
SELECT * FROM appended
UNION ALL
SELECT 'outbox', profile_link, NULL, NULL
FROM (SELECT profile_link FROM stored_contacts UNION SELECT url FROM appended WHERE target = 'contacts')
ANTI JOIN known USING (profile_link)
"""

LOAD_NAMED_TABLES = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, '{field.name}' AS column_name, {position} AS position,
        '{field.dataType.simpleString()}' AS data_type,
        count(*) FILTER ({in_first_load}) AS loaded_first, count(*) FILTER (NOT ({in_first_load})) AS loaded_second,
        count("{field.name}") AS filled, count(DISTINCT "{field.name}") AS distinct_values
    FROM {source}"""
    for name, source, in_first_load in [
        ("leads.contacts", "stored_contacts", "true"),
        ("leads.reactions", "engagements", "export_date < DATE '2025-04-07'"),
        ("crm.contacts", "crm_contacts", "true"),
        ("crm.requests", "delivery_log", "false"),
    ]
    for position, field in enumerate(TABLES[source], 1)
)

WAREHOUSE_SQL_LEADS = f"WITH {_WITH_LEADS} SELECT * FROM leads"

SYNC_NEW_LEADS = f"""
WITH {_WITH_NEW_LEADS}
SELECT profile_link AS hs_linkedin_url, {first_name("name")} AS firstname, {last_name("name")} AS lastname,
    occupation AS jobtitle, post_id, post_name, reaction_type, platform, company_id,
    source_user_id::VARCHAR AS source_user_id
FROM new_leads
"""

CREATE_PAYLOAD = f"""
SELECT 'create' AS op, hs_linkedin_url AS key, '/crm/v3/objects/contacts' AS path,
    json_object('properties', json_object(
        'post_id', post_id, 'reaction_type', reaction_type, 'platform', platform, 'company_id', company_id,
        'post_name', post_name, 'firstname', firstname, 'lastname', lastname, 'jobtitle', jobtitle,
        'linkedin_profile_url', hs_linkedin_url, 'hs_linkedin_url', hs_linkedin_url,
        'pb_linkedin_profile_url', hs_linkedin_url, 'phantombuster_source_user_id', source_user_id
    ))::VARCHAR AS payload
FROM ({SYNC_NEW_LEADS})
"""

SYNC_RESUME = f"""
WITH {_WITH_NEW_LEADS}
SELECT profile_link, count(attempt_id) AS earlier_attempts,
    last(status ORDER BY sent_at, attempt_id) AS last_status, max(sent_at) AS last_sent_at
FROM new_leads
LEFT JOIN (SELECT DISTINCT * FROM delivery_log WHERE op = 'create') ON record_key IS NOT DISTINCT FROM profile_link
GROUP BY profile_link HAVING count(*) FILTER (status = 201) = 0
"""

REACTIONS_TO_NEW_LEADS = f"""
WITH {with_built_tables("engagements")}
SELECT profile_link, {first_name("name")} AS firstname, {last_name("name")} AS lastname, post_id,
    (SELECT min(post_name) FROM posts WHERE posts.post_id = contacts.post_id) AS post_name
FROM contacts ANTI JOIN crm_contacts ON profile_link = coalesce({CRM_LINK}, '')
"""

DELIVERY_RETRY_QUEUE = f"""
WITH attempts AS (
    SELECT *,
        bool_or({SUCCEEDED}) OVER (PARTITION BY op, record_key) AS ever_succeeded,
        bool_or({SUCCEEDED}) OVER (PARTITION BY op, record_key ORDER BY sent_at DESC, attempt_id DESC) AS settled
    FROM (SELECT DISTINCT * FROM delivery_log WHERE op IN ('create', 'update'))
)
SELECT op, record_key, count(*) AS failures, min(sent_at) AS first_failed_at, max(sent_at) AS last_sent_at,
    last(status ORDER BY sent_at, attempt_id) AS last_status,
    last_status IS NULL OR last_status = 429 OR last_status >= 500 AS retryable
FROM attempts WHERE NOT settled AND (op = 'update' OR NOT ever_succeeded)
GROUP BY op, record_key
"""

ENRICH_CONTACTS = f"""
WITH {WITH_ENTRIES}, {WITH_ORGANIZATIONS}
SELECT * FROM (
    SELECT vid, {email_domain(entry_property_sql("email"))} AS domain FROM entries WHERE list_id = '246' AND vid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vid ORDER BY fetch_id DESC, page_no DESC, position DESC) = 1
) JOIN patches USING (domain)
"""

UPDATE_PAYLOAD = f"""
SELECT 'update' AS op, vid::VARCHAR AS key, '/crm/v3/objects/contacts/' || vid AS path,
    json_object('properties', map_from_entries(list((name, value) ORDER BY name)))::VARCHAR AS payload
FROM (UNPIVOT ({ENRICH_CONTACTS}) ON COLUMNS(* EXCLUDE (vid, domain)) INTO NAME name VALUE value)
GROUP BY vid
"""

UPDATE_CONTACTS = f"""
SELECT c.* REPLACE ({", ".join(f"coalesce(p.{name}, c.{name}) AS {name}" for name in PATCH_PROPERTIES)})
FROM crm_contacts c LEFT JOIN ({ENRICH_CONTACTS}) p USING (vid)
"""

RUN_COUNTS = f"""
WITH {_WITH_APPENDED}, {_WITH_NEW_LEADS},
to_push AS (
    SELECT * FROM (
        SELECT profile_link FROM stored_contacts UNION SELECT row_key FROM appended WHERE table_name = 'contacts'
    ) ANTI JOIN known USING (profile_link)
)
SELECT 'contacts_loaded' AS metric, count(*) AS n FROM appended WHERE table_name = 'contacts'
UNION ALL SELECT 'companies_loaded', count(*) FROM appended WHERE table_name = 'companies'
UNION ALL SELECT 'posts_loaded', count(*) FROM appended WHERE table_name = 'posts'
UNION ALL SELECT 'contacts_retrieved', count(*) FROM known
UNION ALL SELECT 'leads_to_push', count(*) FROM to_push
UNION ALL SELECT 'creates_queued', count(*) FROM to_push
UNION ALL SELECT 'updates_queued', count(*) FROM ({ENRICH_CONTACTS})
"""

ENRICH_FIRST_CONTACTS = f"""
WITH {WITH_ENTRIES}, {WITH_ORGANIZATIONS},
first_listed AS (
    SELECT (row_number() OVER (ORDER BY fetch_id, page_no, position))::INT AS place, vid,
        {entry_property_sql("email")} AS email, {email_domain("email")} AS domain
    FROM entries WHERE list_id = '246' AND email IS NOT NULL QUALIFY place <= 20
)
SELECT first_listed.*, company_name, crunchbase_url, total_funding, latest_funding_stage, annual_revenue,
    latest_funding_date, state
FROM first_listed LEFT JOIN organizations USING (domain)
"""

ENRICH_MERGE_CRM = f"""
WITH {WITH_ORGANIZATIONS},
merged AS (
    SELECT vid, coalesce(p.company, c.company) AS company,
        coalesce(p.crunchbase_url, c.crunchbase_url) AS crunchbase_url,
        coalesce(p.total_funding, c.total_funding) AS total_funding,
        coalesce(p.latest_funding_stage, c.latest_funding_stage) AS latest_funding_stage,
        coalesce(p.annualrevenue, c.annualrevenue) AS annualrevenue, coalesce(p.state, c.state) AS state
    FROM crm_contacts c LEFT JOIN patches p ON domain = {email_domain("email")}
),
different AS (
    SELECT * FROM merged
    EXCEPT
    SELECT vid, company, crunchbase_url, total_funding, latest_funding_stage, annualrevenue, state FROM crm_contacts
)
SELECT *, vid IN (SELECT vid FROM different) AS changed FROM merged
"""

PATCHES_WITH_DEFAULTS = f"""
WITH {WITH_ORGANIZATIONS}
SELECT domain, nullif(company_name, '') AS company,
    {_or_fallback("crunchbase_url", "crunchbase_url", "In Crunchbase (URL not listed)")} AS crunchbase_url,
    {amount_text("total_funding")} AS total_funding,
    {_or_fallback("latest_funding_stage", "latest_funding_stage", "Venture backed (funding stage not listed)")}
        AS latest_funding_stage,
    {_or_fallback("annual_revenue", amount_text("annual_revenue"), "Venture Backed (annual rev not listed)")}
        AS annualrevenue,
    {_or_fallback("state", "state", "")} AS state
FROM organizations
"""

ORG_LOOKUP_QUEUE = f"""
WITH {WITH_ORGANIZATIONS},
domains AS (SELECT {email_domain("email")} AS domain, count(*) AS contacts FROM crm_contacts GROUP BY ALL),
asked AS (
    SELECT domain, max(fetched_at) FILTER (outcome <> 'unreadable' AND NOT has_error) AS last_answer_at
    FROM replies GROUP BY domain
)
SELECT * FROM (
    SELECT domain,
        CASE WHEN asked.domain IS NULL THEN 'never_asked'
             WHEN last_answer_at IS NULL THEN 'failed'
             WHEN last_answer_at < (SELECT max(fetched_at) FROM org_responses) - INTERVAL 2160 HOUR THEN 'stale'
        END AS reason,
        contacts, last_answer_at
    FROM domains LEFT JOIN asked USING (domain) WHERE domain <> ''
) WHERE reason IS NOT NULL
"""

REBUILD_COMPANIES = f"""
WITH {with_built_tables("engagements")}
SELECT company_id, company_name, company_url, followers_count FROM companies
"""

REBUILD_CONTACTS = f"""
WITH {with_built_tables("engagements")}
SELECT {_CONTACT_COLUMNS} FROM (SELECT *, 'LinkedIn' AS platform, NULL::VARCHAR AS company_id FROM contacts)
"""

REBUILD_POSTS = f"""
WITH {with_built_tables("engagements")}
SELECT post_url, 'LinkedIn' AS platform, post_id, post_name FROM posts
"""

REACTION_FACTS = f"""
WITH {WITH_LISTED_POSTS}
SELECT profile_link, post_url, post_id,
    lower(last(reaction_type ORDER BY seq) FILTER (reaction_type IS NOT NULL)) AS reaction_type,
    count(*) AS sightings, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM engagements LEFT JOIN listed_posts USING (post_url)
WHERE {IS_PERSON} AND post_url IS NOT NULL
GROUP BY profile_link, post_url, post_id
"""

COMPACT_CONTACTS = f"""
SELECT *, count(*) OVER (PARTITION BY profile_link) AS copies FROM stored_contacts WHERE company_url IS NULL
QUALIFY row_number() OVER (
    PARTITION BY profile_link
    ORDER BY {" + ".join(f"({name} IS NULL)::INT" for name in _CONTACT_COLUMNS.split(", "))}, {_CONTACT_COLUMNS}
) = 1
"""

BACKFILL_POST_IDS = """
WITH sheet AS (
    SELECT * FROM post_links WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY link ORDER BY link_seq) = 1
),
firsts AS (SELECT profile_link, first(post_url ORDER BY seq) AS post_url FROM engagements GROUP BY ALL),
open_rows AS (
    SELECT 'posts' AS table_name, post_url AS row_key, post_url FROM stored_posts WHERE post_id IS NULL
    UNION ALL
    SELECT 'contacts', profile_link, post_url FROM stored_contacts JOIN firsts USING (profile_link)
    WHERE post_id IS NULL
)
SELECT table_name, row_key, id AS post_id, post AS post_name, count(*) AS rows_fixed
FROM open_rows JOIN sheet ON link = post_url GROUP BY ALL
"""

UPSERT_CONTACTS = f"""
WITH was AS (
    SELECT profile_link, min(name) AS name, min(occupation) AS occupation, min(degree) AS degree
    FROM stored_contacts WHERE profile_link IS NOT NULL GROUP BY profile_link
),
seen AS (
    SELECT profile_link, arg_max(name, seq) AS name, arg_max(occupation, seq) AS occupation,
        arg_max(degree, seq) AS degree
    FROM engagements WHERE {IS_PERSON} GROUP BY profile_link
)
SELECT profile_link, coalesce(seen.name, was.name) AS name, coalesce(seen.occupation, was.occupation) AS occupation,
    coalesce(seen.degree, was.degree) AS degree,
    CASE WHEN was.profile_link IS NULL THEN 'insert'
         WHEN coalesce(seen.name, was.name) IS DISTINCT FROM was.name
           OR coalesce(seen.occupation, was.occupation) IS DISTINCT FROM was.occupation
           OR coalesce(seen.degree, was.degree) IS DISTINCT FROM was.degree THEN 'update'
         ELSE 'keep' END AS action
FROM was FULL JOIN seen USING (profile_link)
"""

_EDITED = ", ".join(
    f"""CASE WHEN bool_or(property_name = '{name}')
        THEN last(new_value ORDER BY changed_at, change_id) FILTER (property_name = '{name}')
        ELSE any_value({name}) END AS {name}"""
    for name in ("email", "jobtitle", "social_stage", "social_outreached")
)

CRM_APPLY_CHANGES = f"""
WITH applying AS (
    SELECT crm_changes.* FROM crm_changes LEFT JOIN crm_contacts USING (vid)
    WHERE property_name IN ('email', 'jobtitle', 'social_stage', 'social_outreached')
        AND (modified_at IS NULL OR changed_at > modified_at)
)
SELECT vid, {_EDITED}, coalesce(max(changed_at), any_value(modified_at)) AS modified_at,
    CASE WHEN count(created_at) = 0 THEN 'insert' WHEN count(change_id) > 0 THEN 'update' ELSE 'keep' END AS action
FROM crm_contacts FULL JOIN applying USING (vid) GROUP BY vid
"""

CRM_PLACEHOLDER_REPAIR = r"""
SELECT vid, property_name, old_value, CASE WHEN old_value NOT IN ('None', 'nan') THEN old_value[:-3] END AS new_value
FROM (
    UNPIVOT crm_contacts ON company, crunchbase_url, total_funding, latest_funding_stage, annualrevenue, state
    INTO NAME property_name VALUE old_value
)
WHERE old_value IN ('None', 'nan')
    OR property_name IN ('total_funding', 'annualrevenue') AND regexp_full_match(old_value, '[0-9]+\.0')
"""

ERASE_OPTED_OUT = f"""
SELECT canonical_link,
    (SELECT count(*) FROM engagements WHERE {canonical_link("profile_link")} = canonical_link) AS engagements_deleted,
    (SELECT count(*) FROM stored_contacts WHERE {canonical_link("profile_link")} = canonical_link) AS contacts_deleted,
    (SELECT count(*) FROM delivery_log WHERE op = 'create' AND {canonical_link("record_key")} = canonical_link)
        AS attempts_deleted
FROM (
    SELECT DISTINCT {canonical_link("hs_linkedin_url")} AS canonical_link
    FROM crm_contacts WHERE social_stage = 'Opted out'
)
WHERE canonical_link IS NOT NULL
"""
