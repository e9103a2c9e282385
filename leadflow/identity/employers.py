"""Match leads to organizations by the employer named in their headline.

Scraped leads have no email, so they cannot be looked up by domain. However, a headline such as
"CTO @ Acme Labs" may name an organization whose details were already fetched for another contact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName, with_optimizer_barrier
from leadflow.functions.text import null_to_blank
from leadflow.operators.dedupe import last_per_key
from leadflow.operators.joins import lookup, match, present_in
from leadflow.scratch import materialize_with_metrics
from leadflow.sources.organizations import parse_responses

# Legal suffixes that people omit when naming their employer.
LEGAL_FORMS = ["inc", "llc", "ltd", "gmbh", "co", "s à r l"]

_ORGANIZATION_COLUMNS = ["company_name", "latest_funding_stage", "total_funding"]


def match_employers_by_headline(contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each person's best employer match and number of ``candidates`` (organizations after "at" in a headline).

    The best match has the longest name, with ties broken by the latest response. Names are joined on their
    first word and then in full to avoid a cross join of headlines and organizations. Organizations with
    the same name are counted before any join.
    """
    employers, metrics = materialize_with_metrics(
        _build_employer_lookup(responses), words=F.max("length")
    )
    people = contacts.filter(F.isnotnull("profile_link") & F.isnull("company_url"))
    tokenized = people.select(
        "profile_link", with_optimizer_barrier(_words("occupation")).alias("words")
    )
    words_after_at = F.transform(
        "words",
        lambda word, index: F.when(
            word == "at", F.slice("words", index + 2, metrics["words"] or 1)
        ),
    )
    mentions = tokenized.select(
        "profile_link", F.explode(F.array_compact(words_after_at)).alias("following")
    )
    phrases = match(
        mentions.withColumn("first_word", F.get("following", 0)),
        employers.select(
            F.substring_index("label", " ", 1).alias("first_word"), "length"
        ).distinct(),
        "first_word",
    ).select(
        "profile_link",
        F.array_join(F.slice("following", 1, F.col("length")), " ").alias("label"),
    )
    candidates = match(
        present_in(phrases, employers, "label").distinct(), employers, "label"
    )
    best_matches = last_per_key(
        candidates,
        ["profile_link"],
        F.struct("length", "response_id"),
        candidates=F.sum("domains"),
    )
    return lookup(
        people.select("profile_link").distinct(), best_matches, "profile_link"
    ).select(
        "profile_link",
        F.zeroifnull("candidates").alias("candidates"),
        "domain",
        *_ORGANIZATION_COLUMNS,
    )


def _words(text: ColumnOrName) -> Column:
    """Split text into lowercased alphanumeric tokens, treating each ``@`` as the word ``at``."""
    tokens = F.regexp_extract_all(
        F.replace(null_to_blank(text), F.lit("@"), F.lit(" at ")),
        F.lit(r"[\p{L}\p{Nd}]+"),
        0,
    )
    return F.transform(tokens, lambda token: F.lower(token))


def _build_employer_lookup(responses: DataFrame) -> DataFrame:
    """Return the word count, domain count and latest organization per ``label`` (normalized name, no legal suffix)."""
    normalized = responses.withColumn("domain", F.lower("domain")).filter(
        F.col("domain") != ""
    )
    organizations = (
        parse_responses(normalized, _ORGANIZATION_COLUMNS)
        .filter(F.col("outcome") == "found")
        .select("domain", "response_id", *_ORGANIZATION_COLUMNS)
    )
    label = F.regexp_replace(
        F.array_join(_words("company_name"), " "),
        rf"(?:\A| )(?:{'|'.join(LEGAL_FORMS)})\z",
        "",
    )
    labelled = last_per_key(organizations, ["domain"], "response_id").withColumn(
        "label", with_optimizer_barrier(label)
    )
    latest_per_label = last_per_key(
        labelled.filter(F.col("label") != ""),
        ["label"],
        "response_id",
        domains=F.count("*"),
    )
    return latest_per_label.withColumn("length", F.size(F.split("label", " ")))
