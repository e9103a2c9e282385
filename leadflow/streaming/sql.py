"""Reference DuckDB SQL over the full tables, which the tests compare with each streaming job's final output."""

from leadflow.functions.sql import (
    CRM_LINK,
    IS_PERSON,
    SUCCEEDED,
    email_domain,
    utc_date,
)
from leadflow.plans.sql import with_built_tables
from leadflow.sources.sql import WITH_LISTED_POSTS, WITH_ORGANIZATIONS

INGEST_STREAM = f"""
WITH {with_built_tables("engagements")}
SELECT 'contacts' AS table_name, profile_link AS url, name AS label, post_id AS ref_id FROM contacts
UNION ALL SELECT 'companies', company_url, company_name, company_id FROM companies
UNION ALL SELECT 'posts', post_url, post_name, post_id FROM posts
"""

STREAM_NEW_LEADS = f"""
WITH {WITH_LISTED_POSTS}
SELECT profile_link, seq, name, occupation AS jobtitle, post_id
FROM engagements LEFT JOIN listed_posts USING (post_url)
WHERE {IS_PERSON} AND profile_link NOT IN (SELECT coalesce({CRM_LINK}, '') FROM crm_contacts)
QUALIFY row_number() OVER (PARTITION BY profile_link ORDER BY seq) = 1
"""

STREAM_ENRICH_EMAILS = f"""
WITH {WITH_ORGANIZATIONS}
SELECT * FROM (
    SELECT DISTINCT change_id, vid, {email_domain("new_value")} AS domain FROM crm_changes WHERE property_name = 'email'
) JOIN patches USING (domain)
"""

STREAM_POST_DAILY_COUNTS = f"""
SELECT post_url, day, count(*) AS sightings, count(DISTINCT profile_link) AS reactors,
    count(*) FILTER (export_date - day > 1) AS late_rows
FROM (SELECT *, {utc_date("scraped_at")} AS day FROM engagements)
WHERE post_url IS NOT NULL AND day IS NOT NULL GROUP BY post_url, day
"""

STREAM_CRM_STAGE_COUNTS = """
SELECT new_value AS stage, count(*) AS leads, max(changed_at) AS last_changed_at
FROM (
    SELECT * FROM crm_changes WHERE property_name = 'social_stage'
    QUALIFY row_number() OVER (PARTITION BY vid ORDER BY changed_at DESC, change_id DESC) = 1
)
GROUP BY stage
"""

STREAM_DELIVERY_HEALTH = f"""
SELECT op, to_timestamp((floor(epoch(sent_at) / 21600) - back) * 21600) AS period_start, count(*) AS attempts,
    count(*) FILTER (NOT {SUCCEEDED}) AS failures, count(*) FILTER (status = 429) AS throttled,
    failures / attempts AS failure_share
FROM (SELECT DISTINCT *, unnest(range(4)) AS back FROM delivery_log WHERE op IN ('create', 'update'))
GROUP BY op, period_start
"""

STREAM_ENGAGER_BURSTS = f"""
WITH seen AS (
    SELECT profile_link, post_url, scraped_at, coalesce(
        scraped_at >= lag(scraped_at) OVER (PARTITION BY profile_link ORDER BY scraped_at) + INTERVAL 72 HOUR, true
    ) AS opens
    FROM engagements WHERE {IS_PERSON} AND post_url IS NOT NULL AND scraped_at IS NOT NULL
)
SELECT profile_link, min(scraped_at) AS started_at, max(scraped_at) AS ended_at, count(DISTINCT post_url) AS posts
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY profile_link ORDER BY scraped_at) AS burst_no FROM seen)
GROUP BY profile_link, burst_no HAVING posts >= 3
"""

STREAM_REACTIONS_AFTER_CREATE = """
SELECT attempt_id, seq, profile_link, post_url, sent_at, scraped_at
FROM (SELECT DISTINCT * FROM delivery_log WHERE op = 'create' AND status = 201)
JOIN engagements ON profile_link = record_key AND scraped_at > sent_at AND scraped_at <= sent_at + INTERVAL 168 HOUR
"""
