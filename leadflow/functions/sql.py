"""DuckDB equivalents of the shared expressions, used in the reference SQL that each query is tested against."""

IS_PERSON = "profile_link IS NOT NULL AND company_name IS NULL AND company_url IS NULL"
IS_COMPLETE_COMPANY = "company_name IS NOT NULL AND company_url IS NOT NULL AND followers_count IS NOT NULL"
SUCCEEDED = (
    "coalesce(CASE op WHEN 'create' THEN status = 201 ELSE status < 400 END, false)"
)

_WHITE_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def company_key(name: str) -> str:
    return f"lower(regexp_replace({strip(name)}, '[ ,.]', '', 'g'))"


def canonical_link(link: str) -> str:
    return f"nullif(rtrim(split_part(lower({strip(link)}), '?', 1), '/'), '')"


def email_domain(email: str) -> str:
    return f"string_split({email}, '@')[2]"


def first_name(name: str) -> str:
    return f"coalesce(split_part({name}, ' ', 1), '')"


def last_name(name: str) -> str:
    return f"coalesce(regexp_replace({name}, '^[^ ]* ?', ''), '')"


def amount_text(amount: str) -> str:
    return rf"regexp_replace({amount}::VARCHAR, '\.00$', '')"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_week(timestamp: str) -> str:
    return f"date_trunc('week', {utc_date(timestamp)})::DATE"


CRM_LINK = strip("hs_linkedin_url")
