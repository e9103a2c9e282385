"""Schemas of the tables that the jobs read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def require_columns(df: DataFrame, columns: list[str], description: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")


# Maps the ten columns of a scraped reaction to their headers in a CSV export.
SCRAPED_FIELDS = {
    "source_user_id": "sourceUserId",
    "name": "name",
    "occupation": "occupation",
    "profile_link": "profileLink",
    "degree": "degree",
    "company_name": "companyName",
    "company_url": "companyUrl",
    "followers_count": "followersCount",
    "post_url": "postUrl",
    "reaction_type": "reactionType",
}

ENGAGEMENTS = struct(
    seq=LONG,
    export_date=DATE,
    scraped_at=TIMESTAMP,
    source_user_id=LONG,
    name=STRING,
    occupation=STRING,
    profile_link=STRING,
    degree=STRING,
    company_name=STRING,
    company_url=STRING,
    followers_count=STRING,
    post_url=STRING,
    reaction_type=STRING,
)
EXPORT_FILES = struct(
    file_id=LONG, platform=STRING, landed_at=TIMESTAMP, content=STRING
)
QUARANTINE = struct(file_id=LONG, record_no=LONG, reason=STRING, text=STRING)
POST_LINKS = struct(link_seq=LONG, link=STRING, post=STRING, id=STRING)

CONTACTS = struct(
    source_user_id=LONG,
    name=STRING,
    occupation=STRING,
    profile_link=STRING,
    degree=STRING,
    company_url=STRING,
    post_id=STRING,
    reaction_type=STRING,
    platform=STRING,
    company_id=STRING,
)
COMPANIES = struct(
    company_id=STRING, company_name=STRING, company_url=STRING, followers_count=STRING
)
POSTS = struct(post_url=STRING, platform=STRING, post_id=STRING, post_name=STRING)
ERASED = struct(canonical_link=STRING)
PEOPLE = struct(profile_link=STRING, name=STRING, occupation=STRING, degree=STRING)
REACTIONS = struct(
    profile_link=STRING,
    post_url=STRING,
    post_id=STRING,
    reaction_type=STRING,
    sightings=LONG,
    first_scraped_at=TIMESTAMP,
    last_scraped_at=TIMESTAMP,
)

CRM_PAGES = struct(
    fetch_id=LONG,
    page_no=LONG,
    list_id=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)
CRM_CONTACTS = struct(
    vid=LONG,
    created_at=TIMESTAMP,
    modified_at=TIMESTAMP,
    firstname=STRING,
    lastname=STRING,
    email=STRING,
    jobtitle=STRING,
    hs_linkedin_url=STRING,
    post_id=STRING,
    social_stage=STRING,
    social_outreached=STRING,
    company=STRING,
    crunchbase_url=STRING,
    total_funding=STRING,
    latest_funding_stage=STRING,
    annualrevenue=STRING,
    state=STRING,
)
CRM_CHANGES = struct(
    change_id=LONG,
    vid=LONG,
    property_name=STRING,
    new_value=STRING,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)

ORG_RESPONSES = struct(
    response_id=LONG, domain=STRING, fetched_at=TIMESTAMP, body=STRING
)
LOOKUP_QUEUE = struct(
    domain=STRING, reason=STRING, contacts=LONG, last_answer_at=TIMESTAMP, path=STRING
)

REQUEST_VERSION = struct(at=TIMESTAMP, serial=LONG)
REQUESTS = struct(
    op=STRING, key=STRING, path=STRING, payload=STRING, version=REQUEST_VERSION
)
DELIVERY_LOG = struct(
    attempt_id=LONG,
    op=STRING,
    record_key=STRING,
    sent_at=TIMESTAMP,
    status=INT,
    error=STRING,
)
RESULTS = StructType([*DELIVERY_LOG, *struct(ok=BOOLEAN, version=REQUEST_VERSION)])
