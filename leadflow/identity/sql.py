"""What each exact identity job returns, as DuckDB SQL that compares all pairs. The tests compare the two."""

from leadflow.functions.sql import CRM_LINK, canonical_link, company_key, strip
from leadflow.identity.people import STAGE_PRECEDENCE
from leadflow.sources.sql import WITH_ORGANIZATIONS


def _name_key(name: str) -> str:
    return rf"regexp_replace(lower(split_part({name}, ',', 1)), '\PL', '', 'g')"


def _space_padded_words(text: str) -> str:
    """The words of a text, with one space between them and one at either end."""
    return rf"lower(regexp_replace(' ' || replace({text}, '@', ' at ') || ' ', '[^\pL\p{{Nd}}]+', ' ', 'g'))"


# Follows the table expression ``held(member, key)`` through chains of shared keys.
_WITH_CLUSTERS = """
reached(member, other) AS (
    SELECT member, member FROM held
    UNION
    SELECT reached.member, b.member FROM reached JOIN held a ON a.member = other JOIN held b ON a.key = b.key
),
clusters AS (SELECT member, min(other) AS cluster, count(*) AS size FROM reached GROUP BY member)"""

CRM_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE offered AS (
    SELECT vid, 'email ' || nullif(regexp_extract(lower({strip("email")}), '^[^@]+@[^@]+$'), '') AS key
    FROM crm_contacts
    UNION ALL SELECT vid, 'link ' || {canonical_link("hs_linkedin_url")} FROM crm_contacts
),
held AS (SELECT vid AS member, CASE WHEN count(*) OVER (PARTITION BY key) <= 20 THEN key END AS key FROM offered),
{_WITH_CLUSTERS}
SELECT member AS vid, cluster AS cluster_vid, size AS cluster_size FROM clusters
"""

CRM_MERGE_PLAN = f"""
SELECT cluster_vid AS kept_vid, count(*) AS contacts,
    any_value(nullif({strip("firstname")}, '') ORDER BY modified_at DESC, vid DESC) AS firstname,
    any_value(nullif({strip("lastname")}, '') ORDER BY modified_at DESC, vid DESC) AS lastname,
    any_value(nullif({strip("email")}, '') ORDER BY modified_at DESC, vid DESC) AS email,
    any_value(nullif({CRM_LINK}, '') ORDER BY modified_at DESC, vid DESC) AS hs_linkedin_url,
    any_value(nullif({strip("jobtitle")}, '') ORDER BY modified_at DESC, vid DESC) AS jobtitle,
    any_value(
        social_stage ORDER BY list_position({STAGE_PRECEDENCE}, social_stage) DESC, modified_at DESC, vid DESC
    ) AS social_stage,
    any_value(
        social_outreached ORDER BY social_outreached = 'true' DESC, modified_at DESC, vid DESC
    ) AS social_outreached,
    any_value(nullif({strip("post_id")}, '') ORDER BY created_at, vid) AS post_id
FROM crm_contacts JOIN ({CRM_IDENTITY_CLUSTERS}) USING (vid) GROUP BY cluster_vid HAVING contacts > 1
"""

MATCH_UNLINKED_CONTACTS = f"""
WITH typed AS (
    SELECT vid, {_name_key("concat(firstname, lastname)")} AS a FROM crm_contacts WHERE coalesce({CRM_LINK}, '') = ''
),
scraped AS (SELECT profile_link, {_name_key("name")} AS b FROM stored_contacts WHERE profile_link IS NOT NULL)
SELECT vid, profile_link, min((a <> b)::INT) AS distance
FROM typed JOIN scraped ON a[:2] = b[:2] OR a[-2:] = b[-2:]
WHERE length(a) >= 6 AND length(b) >= 6 AND list_bool_or(list_transform(
    range(greatest(length(a), length(b))),
    lambda n: a[:n] = b[:n] AND (a[n + 2:] = b[n + 2:] OR a[n + 1:] = b[n + 2:] OR a[n + 2:] = b[n + 1:])
))
GROUP BY vid, profile_link
"""

COMPANY_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE held AS (
    SELECT company_url AS member, nullif(company_id, '') AS key FROM stored_companies
    UNION SELECT company_url, nullif({company_key("company_name")}, '') FROM engagements WHERE company_url IS NOT NULL
),
{_WITH_CLUSTERS}
SELECT member AS company_url, cluster AS cluster_url, size AS urls, ids
FROM clusters
JOIN (SELECT cluster, count(DISTINCT key) AS ids FROM clusters JOIN held USING (member) GROUP BY 1) USING (cluster)
"""

SIMILAR_COMPANY_NAMES = f"""
WITH ids AS (SELECT company_id AS id FROM stored_companies UNION SELECT {company_key("company_name")} FROM engagements),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, id[n:n + 2] AS gram FROM (SELECT id, unnest(range(1, length(id) - 1)) AS n FROM ids))
)
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.id < b.id
GROUP BY id_a, id_b, a.size, b.size HAVING similarity >= 0.6
"""

MATCH_HEADLINE_EMPLOYERS = f"""
WITH {WITH_ORGANIZATIONS},
labelled AS (
    SELECT lower(domain) AS domain, response_id, company_name, latest_funding_stage, total_funding,
        regexp_replace({_space_padded_words("company_name")}, ' (inc|llc|ltd|gmbh|co|s à r l) $', ' ') AS label
    FROM replies WHERE outcome = 'found' AND replies.domain <> ''
    QUALIFY row_number() OVER (PARTITION BY lower(replies.domain) ORDER BY response_id DESC) = 1
),
people AS (
    SELECT profile_link, {_space_padded_words("occupation")} AS headline
    FROM stored_contacts WHERE profile_link IS NOT NULL AND company_url IS NULL
),
named AS (
    SELECT DISTINCT profile_link, labelled.*
    FROM people LEFT JOIN labelled ON label <> ' ' AND contains(headline, ' at' || label)
)
SELECT profile_link, count(domain) OVER (PARTITION BY profile_link) AS candidates,
    domain, company_name, latest_funding_stage, total_funding
FROM named
QUALIFY row_number() OVER (PARTITION BY profile_link ORDER BY len(string_split(label, ' ')) DESC, response_id DESC) = 1
"""
