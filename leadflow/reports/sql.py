"""What each exact report returns, as DuckDB SQL over the dataset's tables. The tests compare the two."""

from leadflow.functions.sql import CRM_LINK, IS_PERSON, email_domain, strip, utc_week
from leadflow.sources.sql import WITH_LISTED_POSTS, WITH_ORGANIZATIONS

_WITH_CRM = f"crm AS (SELECT *, {CRM_LINK} AS profile_link, {email_domain('email')} AS domain FROM crm_contacts)"
_WITH_PEOPLE = (
    f"people AS (SELECT * FROM engagements WHERE {IS_PERSON} AND post_url IS NOT NULL)"
)
_WITH_EDGES = (
    f"{_WITH_PEOPLE}, ties AS (SELECT DISTINCT profile_link, post_url FROM people)"
)

POST_PERFORMANCE = f"""
WITH {WITH_LISTED_POSTS}, {_WITH_PEOPLE},
firsts AS (SELECT arg_min(post_url, seq) AS post_url FROM people GROUP BY profile_link),
commonest AS (
    SELECT post_url, lower(reaction_type) AS top_reaction FROM people WHERE reaction_type IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY post_url ORDER BY count(DISTINCT profile_link) DESC, top_reaction) = 1
)
SELECT post_url, post_name, count(DISTINCT profile_link) FILTER ({IS_PERSON}) AS people,
    (SELECT count(*) FROM firsts WHERE firsts.post_url = e.post_url) AS new_people,
    count(DISTINCT company_url) AS companies, top_reaction
FROM engagements e LEFT JOIN listed_posts USING (post_url) LEFT JOIN commonest USING (post_url)
WHERE post_url IS NOT NULL GROUP BY post_url, post_name, top_reaction
"""

POST_FUNNEL = f"""
WITH {_WITH_CRM},
leads AS (SELECT profile_link, min(post_id) AS post_id FROM stored_contacts WHERE profile_link IS NOT NULL GROUP BY 1)
SELECT l.post_id, (SELECT min(post_name) FROM stored_posts p WHERE p.post_id = l.post_id) AS post_name,
    count(DISTINCT profile_link) AS leads,
    count(DISTINCT profile_link) FILTER (vid IS NOT NULL) AS in_crm,
    count(DISTINCT profile_link) FILTER (social_outreached = 'true') AS outreached,
    count(DISTINCT profile_link) FILTER (social_stage IN ('Qualified', 'Won')) AS qualified,
    count(DISTINCT profile_link) FILTER (social_stage = 'Won') AS won,
    qualified / count(DISTINCT profile_link) AS qualified_share
FROM leads l LEFT JOIN crm USING (profile_link) GROUP BY l.post_id
"""

LEAD_ATTRIBUTION = f"""
WITH {_WITH_CRM},
touches AS (
    SELECT post_url, row_number() OVER (PARTITION BY profile_link ORDER BY min(seq)) AS touch_no,
        count(*) OVER (PARTITION BY profile_link) AS touch_count
    FROM engagements
    WHERE post_url IS NOT NULL
        AND profile_link IN (SELECT profile_link FROM crm WHERE social_stage IN ('Qualified', 'Won'))
    GROUP BY profile_link, post_url
)
SELECT post_url, count(*) AS leads, count(*) FILTER (touch_no = 1) AS first_touch,
    count(*) FILTER (touch_no = touch_count) AS last_touch, sum(1 / touch_count) AS shared_credit
FROM touches GROUP BY post_url
"""

ACCOUNT_ROLLUP = f"""
WITH {WITH_ORGANIZATIONS}, {_WITH_CRM},
accounts AS (
    SELECT domain, count(*) AS contacts, count(*) FILTER (social_stage IN ('Qualified', 'Won')) AS qualified
    FROM crm WHERE domain <> '' GROUP BY domain
),
activity AS (
    SELECT domain, count(DISTINCT (profile_link, post_url)) AS reactions, max(scraped_at) AS last_reaction_at
    FROM (SELECT DISTINCT domain, profile_link FROM crm) JOIN engagements USING (profile_link)
    WHERE post_url IS NOT NULL GROUP BY domain
)
SELECT domain, company_name AS company, latest_funding_stage, total_funding, contacts, qualified,
    coalesce(reactions, 0) AS reactions, last_reaction_at
FROM organizations JOIN accounts USING (domain) LEFT JOIN activity USING (domain)
"""

OUTREACH_SHORTLIST = f"""
WITH {_WITH_CRM}, {_WITH_PEOPLE},
untouched AS (
    SELECT source_user_id, profile_link, count(DISTINCT post_url) AS posts, max(export_date) AS last_export
    FROM people
    ANTI JOIN (SELECT * FROM crm WHERE social_outreached = 'true' OR social_stage <> 'New') USING (profile_link)
    WHERE source_user_id IS NOT NULL AND (SELECT max(export_date) FROM engagements) - export_date < 28
    GROUP BY ALL
)
SELECT source_user_id,
    (row_number() OVER (PARTITION BY source_user_id ORDER BY posts DESC, last_export DESC, profile_link))::INT AS place,
    profile_link, posts, last_export
FROM untouched QUALIFY place <= 100
"""

REACTIONS_BY_STAGE = f"""
WITH {_WITH_CRM},
seen AS (
    SELECT vid, min(scraped_at) AS seen_at
    FROM engagements JOIN (SELECT profile_link, min(vid) AS vid FROM crm GROUP BY 1) USING (profile_link)
    WHERE post_url IS NOT NULL AND scraped_at IS NOT NULL GROUP BY vid, profile_link, post_url
),
staged AS (
    SELECT *, (
        SELECT last(new_value ORDER BY changed_at, change_id) FROM crm_changes c
        WHERE c.vid = seen.vid AND property_name = 'social_stage' AND changed_at <= seen_at
    ) AS stage
    FROM seen
)
SELECT {utc_week("seen_at")} AS week, stage, count(*) AS reactions, count(DISTINCT vid) AS contacts
FROM staged GROUP BY ALL
"""

CRM_STAGE_HISTORY = """
WITH kept AS (
    SELECT vid, changed_at, new_value AS stage FROM crm_changes WHERE property_name = 'social_stage'
    QUALIFY row_number() OVER (PARTITION BY vid, changed_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM kept WINDOW w AS (PARTITION BY vid ORDER BY changed_at)
    QUALIFY row_number() OVER w = 1 OR stage IS DISTINCT FROM lag(stage) OVER w
)
SELECT vid, (row_number() OVER w)::INT AS spell_no, stage, lag(stage) OVER w AS previous_stage,
    changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
    (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 AS seconds
FROM starts WINDOW w AS (PARTITION BY vid ORDER BY changed_at)
"""

OCCUPATION_HISTORY = f"""
WITH seen AS (
    SELECT profile_link, scraped_at, seq, {strip("occupation")} AS headline,
        lower(headline) IS DISTINCT FROM lag(lower(headline)) OVER (PARTITION BY profile_link ORDER BY scraped_at, seq)
            AS is_new
    FROM engagements WHERE {IS_PERSON} AND scraped_at IS NOT NULL AND headline <> ''
),
numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY profile_link ORDER BY scraped_at, seq))::INT AS version FROM seen
)
SELECT profile_link, version, any_value(headline) FILTER (is_new) AS occupation, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY profile_link ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY profile_link, version
"""

FUNDING_ROUND_CHANGES = f"""
WITH {WITH_ORGANIZATIONS}, {_WITH_CRM}
SELECT response_id, domain, fetched_at, lag(latest_funding_stage) OVER w AS old_stage,
    latest_funding_stage AS new_stage, total_funding - lag(total_funding) OVER w AS funding_added,
    (SELECT count(*) FROM crm WHERE crm.domain = replies.domain) AS contacts
FROM replies WHERE domain IS NOT NULL AND latest_funding_stage IS NOT NULL
WINDOW w AS (PARTITION BY domain ORDER BY response_id) QUALIFY old_stage <> new_stage
"""

COMPANY_FOLLOWER_GROWTH = rf"""
WITH readings AS (
    SELECT *, floor(
        regexp_extract(replace(shown, ',', ''), '^[0-9]+(\.[0-9]{{1,6}})?')::DECIMAL(28, 6)
        * CASE WHEN shown LIKE '%K %' THEN 1000 WHEN shown LIKE '%M %' THEN 1000000 ELSE 1 END
    )::BIGINT AS followers
    FROM (SELECT *, {strip("followers_count")} AS shown FROM engagements)
    WHERE company_url IS NOT NULL AND scraped_at IS NOT NULL
        AND regexp_full_match(shown, '[0-9](,*[0-9]){{0,11}}(\.[0-9]+)?[KM]? followers?')
)
SELECT company_url, count(*) AS readings, first(followers ORDER BY scraped_at, seq) AS first_followers,
    last(followers ORDER BY scraped_at, seq) AS last_followers,
    (last_followers - first_followers) / nullif(first_followers, 0) AS growth
FROM readings GROUP BY company_url
"""

ENGAGER_COHORTS = f"""
WITH {_WITH_PEOPLE},
weeks AS (
    SELECT profile_link, {utc_week("min(scraped_at)")} AS week FROM people WHERE scraped_at IS NOT NULL
    GROUP BY profile_link, post_url
),
counted AS (
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT profile_link) AS people
    FROM (SELECT *, min(week) OVER (PARTITION BY profile_link) AS cohort_week FROM weeks) GROUP BY ALL
)
SELECT *, people / cohort_size AS share
FROM counted JOIN (SELECT cohort_week, people AS cohort_size FROM counted WHERE weeks_since = 0) USING (cohort_week)
"""

POST_AUDIENCE_OVERLAP = f"""
WITH {_WITH_EDGES},
sized AS (SELECT *, count(*) OVER (PARTITION BY post_url) AS size FROM ties)
SELECT a.post_url AS post_a, b.post_url AS post_b, count(*) AS shared_people,
    shared_people / (a.size + b.size - shared_people) AS jaccard
FROM sized a JOIN sized b ON a.profile_link = b.profile_link AND a.post_url < b.post_url
GROUP BY post_a, post_b, a.size, b.size HAVING shared_people >= 3
"""

_RANK_STEPS = ",".join(f"""
scores_{step + 1} AS (
    SELECT target AS node, 0.15 * any_value(start) + 0.85 * sum(score / degree) AS score
    FROM arcs JOIN scores_{step} s ON s.node = source JOIN nodes n ON n.node = target GROUP BY target
)""" for step in range(10))

LOOKALIKE_RANK = f"""
WITH {_WITH_CRM}, {_WITH_EDGES},
arcs AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS degree FROM (
        SELECT 'person ' || profile_link AS source, 'post ' || post_url AS target FROM ties
        UNION ALL SELECT 'post ' || post_url, 'person ' || profile_link FROM ties
    )
),
nodes AS (
    SELECT *, CASE WHEN is_seed THEN 1 / count(*) OVER (PARTITION BY is_seed) ELSE 0 END AS start FROM (
        SELECT DISTINCT source AS node,
            EXISTS (SELECT 1 FROM crm WHERE social_stage = 'Won' AND 'person ' || profile_link = source) AS is_seed
        FROM arcs
    )
),
scores_0 AS (SELECT node, start AS score FROM nodes), {_RANK_STEPS}
SELECT node[8:] AS profile_link, is_seed, score FROM scores_10 JOIN nodes USING (node) WHERE node LIKE 'person %'
"""


def _majority_label_sql(voters: str, by: str, target: str) -> str:
    return f"""(
    SELECT {target}, label FROM ties JOIN {voters} USING ({by}) GROUP BY {target}, label
    QUALIFY row_number() OVER (PARTITION BY {target} ORDER BY count(*) DESC, label) = 1
)"""


_LABEL_PROPAGATION_STEPS = ",".join(
    f"""
people_{step} AS {_majority_label_sql(f"posts_{step - 1}", "post_url", "profile_link")},
posts_{step} AS {_majority_label_sql(f"people_{step}", "profile_link", "post_url")}"""
    for step in range(1, 6)
)

AUDIENCE_COMMUNITIES = f"""
WITH {_WITH_EDGES}, posts_0 AS (SELECT DISTINCT post_url, post_url AS label FROM ties), {_LABEL_PROPAGATION_STEPS}
SELECT 'person' AS kind, profile_link AS url, label AS community FROM people_5
UNION ALL SELECT 'post', post_url, label FROM posts_5
"""
