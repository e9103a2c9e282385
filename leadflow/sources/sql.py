"""Reference DuckDB SQL over the dataset's tables, which the tests compare with each reader's output."""

from leadflow.functions.sql import amount_text, strip
from leadflow.schemas import SCRAPED_FIELDS
from leadflow.sources.downloads import NULL_TOKENS
from leadflow.sources.flatten import STANDARD_PROPERTIES

_HEADERS = str(list(SCRAPED_FIELDS.values()))
_FIELD_PROJECTIONS = ", ".join(
    f"cells[list_position(header, '{header}')] AS {name}"
    for name, header in SCRAPED_FIELDS.items()
)


def entry_property_sql(name: str) -> str:
    return f"json_extract_string(entry, '$.properties.{name}.value')"


def _text_field_sql(field: str) -> str:
    return f"json_extract_string(organization, '$.{field}')"


def _amount_field_sql(field: str) -> str:
    is_number = (
        f"json_type(organization, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    return f"CASE WHEN {is_number} THEN TRY_CAST({_text_field_sql(field)} AS DECIMAL(38, 2)) END"


# Common table expressions, also used by the reference SQL in other packages.

WITH_LISTED_POSTS = """
listed_posts AS (
    SELECT link AS post_url, id AS post_id, post AS post_name FROM post_links
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY link_seq) = 1
)"""

WITH_RECORDS = rf"""
texts AS (
    SELECT file_id, platform,
        regexp_extract_all(regexp_replace(content, '^\x{{feff}}', ''), '(?:"[^"]*"|[^"\r\n])+') AS texts
    FROM export_files
),
lines AS (
    SELECT file_id, platform, line_no, list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
        lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) AS cells
    FROM (SELECT file_id, platform, unnest(texts) AS line, generate_subscripts(texts, 1) - 1 AS line_no FROM texts)
),
headers AS (SELECT file_id, cells AS header FROM lines WHERE line_no = 0),
records AS (
    SELECT file_id, line_no::BIGINT AS record_no, platform, {_FIELD_PROJECTIONS}
    FROM (
        SELECT * REPLACE (
            list_transform(cells, lambda cell: CASE WHEN NOT list_contains({NULL_TOKENS}, cell) THEN cell END) AS cells
        ) FROM lines
    ) JOIN headers USING (file_id)
    WHERE line_no > 0 AND len(cells) <= len(header) AND list_has_all(header, {_HEADERS})
)"""

WITH_ENTRIES = """
sound_pages AS (
    SELECT * FROM (SELECT *, TRY_CAST(body AS JSON) AS page FROM crm_pages)
    WHERE status = 200 AND page_no >= 0 AND json_type(page) = 'OBJECT'
),
usable_pages AS (
    SELECT * FROM sound_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY page_no) = page_no + 1
),
entries AS (
    SELECT *, TRY_CAST(json_extract_string(entry, '$.vid') AS BIGINT) AS vid
    FROM (
        SELECT fetch_id, page_no, list_id, fetched_at,
            (generate_subscripts(contacts, 1) - 1)::INT AS position, unnest(contacts) AS entry
        FROM (SELECT *, json_extract(page, '$.contacts[*]') AS contacts FROM usable_pages)
    )
)"""

WITH_PROPERTIES = f"""{WITH_ENTRIES},
properties AS (
    SELECT fetch_id, page_no, position, pair.key AS name, json_extract_string(pair.value, '$.value') AS value
    FROM (
        SELECT *, unnest(map_entries(TRY_CAST(json_extract(entry, '$.properties') AS MAP(VARCHAR, JSON)))) AS pair
        FROM entries
    )
)"""

WITH_ORGANIZATIONS = f"""
replies AS (
    SELECT response_id, domain, fetched_at, organization,
        json_extract_string(reply, '$.error') IS NOT NULL AS has_error,
        CASE WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
             WHEN json_type(organization) = 'OBJECT' THEN 'found'
             WHEN has_error THEN 'error'
             ELSE 'empty' END AS outcome,
        {_text_field_sql("name")} AS company_name,
        {_text_field_sql("crunchbase_url")} AS crunchbase_url,
        {_amount_field_sql("total_funding")} AS total_funding,
        {_text_field_sql("latest_funding_stage")} AS latest_funding_stage,
        {_amount_field_sql("annual_revenue")} AS annual_revenue,
        {_text_field_sql("latest_funding_round_date")} AS latest_funding_date,
        {_text_field_sql("state")} AS state
    FROM (
        SELECT *, TRY_CAST(body AS JSON) AS reply, json_extract(reply, '$.organization') AS organization
        FROM org_responses
    )
),
organizations AS (
    SELECT * FROM replies WHERE outcome = 'found' AND domain IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY response_id DESC) = 1
),
patches AS (
    SELECT * FROM (
        SELECT domain, nullif(company_name, '') AS company, crunchbase_url,
            {amount_text("total_funding")} AS total_funding, latest_funding_stage,
            {amount_text("annual_revenue")} AS annualrevenue, state
        FROM organizations
    )
    WHERE coalesce(company, crunchbase_url, total_funding, latest_funding_stage, annualrevenue, state) IS NOT NULL
)"""

SCAN_EXPORT_FILES = f"""
WITH {WITH_RECORDS}
SELECT * REPLACE (
    CASE WHEN regexp_full_match(source_user_id, '[+-]?[0-9]+') THEN TRY_CAST(source_user_id AS BIGINT) END
    AS source_user_id
) FROM records
"""

EXPORT_FILE_AUDIT = f"""
WITH {WITH_RECORDS},
counted AS (
    SELECT file_id, coalesce(any_value(header), []) AS titles,
        count(*) FILTER (line_no > 0) AS records,
        count(*) FILTER (len(cells) < len(header)) AS short_records,
        count(*) FILTER (len(cells) > len(header)) AS long_records
    FROM export_files LEFT JOIN headers USING (file_id) LEFT JOIN lines USING (file_id)
    GROUP BY file_id
),
compared AS (
    SELECT *,
        list_filter({_HEADERS}, lambda title: NOT list_contains(titles, title)) AS missing,
        list_filter(list_distinct(titles), lambda title: NOT list_contains({_HEADERS}, title)) AS extra
    FROM counted
)
SELECT file_id,
    CASE WHEN len(titles) = 0 THEN 'empty'
         WHEN len(missing) > 0 THEN 'missing_fields'
         WHEN records = 0 THEN 'header_only'
         WHEN short_records + long_records > 0 THEN 'ragged'
         ELSE 'ok' END AS verdict,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_fields,
    coalesce(array_to_string(list_sort(extra), ','), '') AS extra_fields,
    records, short_records, long_records
FROM compared
"""

SCAN_POST_LINKS = f"WITH {WITH_LISTED_POSTS} SELECT * FROM listed_posts"

SCAN_CRM_PAGES = f"""
WITH {WITH_ENTRIES}
SELECT fetch_id, page_no, position, vid,
    coalesce({strip(entry_property_sql("hs_linkedin_url"))}, '') AS hs_linkedin_url, {entry_property_sql("email")} AS email
FROM entries WHERE list_id = '246'
"""

CRM_FETCH_AUDIT = f"""
WITH {WITH_ENTRIES},
fetches AS (
    SELECT fetch_id, min(list_id) AS list_id, count(*) AS landed_pages,
        (SELECT count(*) FROM usable_pages u WHERE u.fetch_id = p.fetch_id) AS usable_pages,
        (SELECT count(*) FROM entries e WHERE e.fetch_id = p.fetch_id) AS entries
    FROM crm_pages p GROUP BY fetch_id
)
SELECT f.*,
    CASE WHEN f.landed_pages > f.usable_pages THEN
        CASE WHEN stop.status IS NULL THEN 'missing_page' WHEN stop.status <> 200 THEN 'bad_status' ELSE 'bad_body' END
    WHEN json_extract(tail.page, '$."has-more"')::VARCHAR IS DISTINCT FROM 'true' THEN 'complete'
    WHEN json_extract_string(tail.page, '$."vid-offset"') IS NULL THEN 'no_cursor'
    ELSE 'unfinished' END AS verdict
FROM fetches f
LEFT JOIN crm_pages stop ON stop.fetch_id = f.fetch_id AND stop.page_no = f.usable_pages
LEFT JOIN sound_pages tail ON tail.fetch_id = f.fetch_id AND tail.page_no = f.usable_pages - 1
"""

FLATTEN_FIXED_PROPERTIES = f"""
WITH {WITH_ENTRIES}
SELECT fetch_id, page_no, position, vid,
    {", ".join(f"{entry_property_sql(name)} AS {name}" for name in STANDARD_PROPERTIES)}
FROM entries
"""

FLATTEN_ALL_PROPERTIES = f"""
WITH {WITH_PROPERTIES}
SELECT fetch_id, page_no, position, name AS column_name, value
FROM properties WHERE name <> 'vid' AND value IS NOT NULL
UNION ALL
SELECT fetch_id, page_no, position, 'vid', vid::VARCHAR FROM entries WHERE vid IS NOT NULL
"""

PARSE_ORGANIZATIONS = f"""
WITH {WITH_ORGANIZATIONS}
SELECT * EXCLUDE (fetched_at, organization, has_error) FROM replies
"""
