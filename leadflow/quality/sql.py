"""DuckDB reference queries over the dataset's tables, used by the tests to verify each quality check's output."""

from leadflow.functions.sql import (
    CRM_LINK,
    canonical_link,
    email_domain,
    strip,
    utc_date,
)
from leadflow.schemas import SCRAPED_FIELDS
from leadflow.sources.sql import (
    WITH_ENTRIES,
    WITH_ORGANIZATIONS,
    WITH_PROPERTIES,
    entry_property_sql,
)

EXPORT_QUALITY_BY_DAY = f"""
SELECT export_date, count(*) AS rows_read,
    count(*) FILTER (profile_link IS NULL) AS null_links,
    count(*) FILTER (post_url IS NULL) AS null_posts,
    count(post_url) FILTER (post_url NOT IN (SELECT link FROM post_links)) AS unlisted_posts,
    count(*) FILTER (list_count([company_name, company_url, followers_count]) IN (1, 2)) AS partial_companies,
    count(*) FILTER (export_date - {utc_date("scraped_at")} > 1) AS late_rows,
    count(*) FILTER (copy_no > 1) AS repeated_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY scraped_at, {", ".join(SCRAPED_FIELDS)} ORDER BY seq) AS copy_no
    FROM engagements
)
GROUP BY export_date
"""

POST_SHEET_AUDIT = """
WITH sheet AS (SELECT * FROM post_links WHERE link NOT IN ('', 'link'))
SELECT 'repeated_link' AS issue, link AS subject, count(*) AS n FROM sheet GROUP BY link HAVING n > 1
UNION ALL SELECT 'shared_id', id, count(DISTINCT link) AS n FROM sheet WHERE id <> '' GROUP BY id HAVING n > 1
UNION ALL SELECT 'blank_id', link, count(*) FROM sheet WHERE id = '' GROUP BY link
UNION ALL SELECT 'unused_link', link, count(*) FROM sheet ANTI JOIN engagements ON link = post_url GROUP BY link
UNION ALL SELECT 'unlisted_post', post_url, count(*) FROM engagements ANTI JOIN sheet ON link = post_url
    WHERE post_url IS NOT NULL GROUP BY post_url
"""

WAREHOUSE_INTEGRITY = """
SELECT 'repeated_contact' AS issue, profile_link AS subject, count(*) AS n FROM stored_contacts GROUP BY 2 HAVING n > 1
UNION ALL SELECT 'repeated_company', company_url, count(*) AS n FROM stored_companies GROUP BY 2 HAVING n > 1
UNION ALL SELECT 'repeated_post', post_url, count(*) AS n FROM stored_posts GROUP BY 2 HAVING n > 1
UNION ALL SELECT 'shared_company_id', company_id, count(DISTINCT company_url) AS n FROM stored_companies
    GROUP BY 2 HAVING n > 1
UNION ALL SELECT 'shared_post_id', post_id, count(DISTINCT post_url) AS n FROM stored_posts
    WHERE post_id IS NOT NULL GROUP BY 2 HAVING n > 1
UNION ALL SELECT 'orphan_post_id', post_id, count(*) FROM stored_contacts ANTI JOIN stored_posts USING (post_id)
    WHERE post_id IS NOT NULL GROUP BY 2
UNION ALL SELECT 'company_as_contact', company_url, count(*) FROM stored_contacts
    WHERE company_url IS NOT NULL GROUP BY 2
"""

WAREHOUSE_CRM_RECONCILE = f"""
WITH warehouse AS (
    SELECT {canonical_link("profile_link")} AS canonical_link, count(*) AS n,
        bool_and(EXISTS (SELECT 1 FROM crm_contacts WHERE {CRM_LINK} = profile_link)) AS all_known
    FROM stored_contacts GROUP BY 1
),
crm AS (
    SELECT {canonical_link("hs_linkedin_url")} AS canonical_link, count(*) AS n, min(vid) AS first_vid
    FROM crm_contacts GROUP BY 1
)
SELECT canonical_link, coalesce(warehouse.n, 0) AS stored_rows, coalesce(crm.n, 0) AS crm_rows, first_vid,
    CASE WHEN crm_rows = 0 THEN 'warehouse_only' WHEN stored_rows = 0 THEN 'crm_only'
         WHEN all_known THEN 'matched' ELSE 'respelled' END AS status
FROM warehouse FULL JOIN crm USING (canonical_link) WHERE canonical_link IS NOT NULL
"""

CRM_LIST_DIFF = f"""
WITH {WITH_PROPERTIES},
snapshots AS (
    SELECT list_id, day AS snapshot_date, lag(day) OVER (PARTITION BY list_id ORDER BY day) AS day_before
    FROM (SELECT DISTINCT list_id, {utc_date("fetched_at")} AS day FROM usable_pages)
    QUALIFY day_before IS NOT NULL
),
members AS (
    SELECT list_id, {utc_date("fetched_at")} AS day, vid, fetch_id, page_no, position FROM entries
    WHERE vid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_id, day, vid ORDER BY fetch_id DESC, page_no DESC, position DESC) = 1
),
sides AS (
    SELECT members.*, snapshot_date, day = snapshot_date AS is_new
    FROM members JOIN snapshots USING (list_id) WHERE day IN (snapshot_date, day_before)
),
differences AS (
    SELECT list_id, snapshot_date, vid, name FROM sides JOIN properties USING (fetch_id, page_no, position)
    GROUP BY ALL HAVING max(value) FILTER (is_new) IS DISTINCT FROM max(value) FILTER (NOT is_new)
)
SELECT list_id, snapshot_date, vid,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_and(NOT is_new) THEN 'missing'
         WHEN count(name) > 0 THEN 'changed' END AS change,
    CASE WHEN change = 'changed' THEN string_agg(DISTINCT name, ',' ORDER BY name) END AS changed_properties
FROM sides LEFT JOIN differences USING (list_id, snapshot_date, vid)
GROUP BY list_id, snapshot_date, vid HAVING change IS NOT NULL
"""

CRM_CREATE_AUDIT = f"""
WITH {WITH_ENTRIES},
created AS (
    SELECT record_key AS profile_link, count(DISTINCT attempt_id) AS creations, min(sent_at) AS first_created_at
    FROM delivery_log WHERE op = 'create' AND status = 201 AND record_key IS NOT NULL GROUP BY 1
),
listed AS (
    SELECT coalesce({strip(entry_property_sql("hs_linkedin_url"))}, '') AS profile_link FROM entries WHERE list_id = '246'
)
SELECT 'created_twice' AS issue, * FROM created WHERE creations > 1
UNION ALL
SELECT 'not_listed', * FROM created ANTI JOIN listed USING (profile_link)
WHERE first_created_at < (SELECT max(fetched_at) FROM usable_pages WHERE list_id = '246')
"""

ENRICHMENT_COVERAGE = f"""
WITH {WITH_ORGANIZATIONS}
SELECT social_stage, outcome, count(*) AS contacts, count(DISTINCT domain) AS domains
FROM (
    SELECT social_stage, domain,
        CASE WHEN email IS NULL THEN 'no_email'
             WHEN domain IS NULL THEN 'no_domain'
             WHEN domain IN (SELECT domain FROM organizations) THEN 'enrichable'
             WHEN domain IN (SELECT domain FROM org_responses) THEN 'no_organization'
             ELSE 'never_asked' END AS outcome
    FROM (SELECT *, nullif({email_domain("email")}, '') AS domain FROM crm_contacts)
)
GROUP BY ALL
"""
