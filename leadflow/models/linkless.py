"""Entity resolution: match reactions without a profile link to known people.

The load collapses all such reactions into one contact. Here each one produces a few match keys, such
as its name, or its headline and post. Each key yields one candidate: the known person most often
observed with it. This avoids comparing a reaction with everyone who has a common name. A model learns
how to weight each key from the candidate's share of its observations and the number of people who
have it. The model is trained on linked reactions whose link is masked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import blank_to_null, canonical_link, name_key, strip
from leadflow.models import ModelResult, report_metrics
from leadflow.models.features import add_prior_examples
from leadflow.operators.dedupe import last_per_key
from leadflow.operators.joins import lookup, match, union_by_name
from leadflow.operators.partitioning import repartition_for_parsing
from leadflow.scratch import materialize, materialize_with_metrics

# Each match key and the attributes that must all be equal for it to match.
_MATCH_KEYS = {
    "by_name": ["name_key"],
    "by_name_and_headline": ["name_key", "headline"],
    "by_name_and_post": ["name_key", "post_url"],
    "by_all": ["name_key", "headline", "post_url"],
    "by_headline": ["headline"],
    "by_headline_and_post": ["headline", "post_url"],
    "by_initials_and_headline": ["initials", "headline"],
}

_FEATURES = [
    f"{key}_{measure}" for key in _MATCH_KEYS for measure in ("share", "rarity")
]


@dataclass(frozen=True)
class HoldoutConfig:
    """Sampling fractions for building labeled examples. Unlinked reactions are still matched against everyone.

    ``withheld`` is the fraction of reactions whose link is masked. ``strangers`` is the fraction of
    people whose links are all masked, so the model also sees people with no correct match.
    ``tested`` is the fraction of people held out of training for evaluation.
    """

    withheld: float = 0.1
    strangers: float = 0.1
    tested: float = 0.3


def match_unlinked_reactions(
    reactions: DataFrame,
    contacts: DataFrame,
    folder: str,
    min_probability: float = 0.5,
    holdout: HoldoutConfig = HoldoutConfig(),
) -> ModelResult:
    """Return one row per unlinked non-company reaction, with the matched ``profile_link`` and probability (``chance``).

    Both are null if no candidate exceeds ``min_probability``. ``engager`` identifies the person either
    way: it is the canonical link, falling back to a key built from name and headline, then to null.
    Reports precision and recall on the masked links of people held out of training.
    """
    observations, observation_counts = materialize_with_metrics(
        _build_observations(reactions, contacts, holdout),
        findable=F.count_if((F.col("role") == "test") & ~F.col("stranger")),
    )
    candidates = materialize(_build_candidates(observations))
    is_train = F.col("role") == "train"
    scored = candidates.filter(~is_train).withColumn(
        "chance", _fit_match_probability(candidates.filter(is_train))
    )
    above_threshold = scored.filter(F.col("chance") > min_probability).select(
        "seq", "role", "label", "candidate", "chance"
    )
    matches, test_counts = materialize_with_metrics(
        last_per_key(above_threshold, ["seq"], F.struct("chance", "candidate")),
        made=F.count_if(F.col("role") == "test"),
        right=F.count_if(F.col("label") == 1),
    )
    profile_links = observations.groupBy(F.col("person").alias("candidate")).agg(
        F.min("profile_link").alias("profile_link")
    )
    resolved = lookup(
        matches.filter(F.col("role") == "open").select("seq", "candidate", "chance"),
        profile_links,
        "candidate",
    )
    unlinked = reactions.filter(
        _is_not_company() & canonical_link("profile_link").isNull()
    ).drop("profile_link")
    attributes = _match_attributes()
    fallback_key = F.concat(
        F.lit("unlinked:"),
        attributes["name_key"],
        F.lit(":"),
        F.md5(F.concat_ws("", attributes["headline"])),
    )
    result = lookup(unlinked, resolved, "seq").select(
        "seq",
        "name",
        "occupation",
        "post_url",
        "profile_link",
        "chance",
        F.coalesce(canonical_link("profile_link"), fallback_key).alias("engager"),
    )
    return report_metrics(
        result,
        folder,
        tested_matches=test_counts["made"],
        precision=(
            test_counts["right"] / test_counts["made"] if test_counts["made"] else None
        ),
        recall=(
            test_counts["right"] / observation_counts["findable"]
            if observation_counts["findable"]
            else None
        ),
    )


def _fit_match_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the match probability as an expression over the feature columns.

    The probability is capped at the candidate's largest share of any match key, so indistinguishable
    people with the same name stay unmatched.
    """
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    estimator = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4)
    model = estimator.fit(assembler.transform(add_prior_examples(examples).na.fill(0)))
    log_odds = (
        sum(
            float(weight) * F.col(name)
            for name, weight in zip(_FEATURES, model.coefficients)
        )
        + model.intercept
    )
    return F.least(
        1 / (1 + F.exp(-log_odds)), F.greatest(*[f"{key}_share" for key in _MATCH_KEYS])
    )


def _is_not_company() -> Column:
    return F.isnull("company_name") & F.isnull("company_url")


def _match_attributes() -> dict[str, Column]:
    initials = F.regexp_extract_all(
        F.lower(F.substring_index("name", ",", 1)), F.lit(r"(\p{L})\p{L}*"), 1
    )
    return {
        "name_key": blank_to_null(name_key("name")),
        "initials": blank_to_null(F.array_join(initials, "")),
        "headline": blank_to_null(F.lower(strip("occupation"))),
    }


def _in_hash_sample(fraction: float, salt: str, column: str) -> Column:
    """Return a predicate that deterministically samples about ``fraction`` of the column's values."""
    return F.xxhash64(F.lit(salt), column) / 2.0**64 + 0.5 < fraction


def _build_observations(
    reactions: DataFrame, contacts: DataFrame, holdout: HoldoutConfig
) -> DataFrame:
    """Union scraped and stored people, adding hashed match keys (``clues``) and a ``role``: open, known, train or test."""
    records = union_by_name(repartition_for_parsing(reactions, "seq"), contacts).filter(
        _is_not_company()
    )
    records = records.withColumns(
        {**_match_attributes(), "link": canonical_link("profile_link")}
    )
    records = records.withColumn(
        "person", F.when(F.isnotnull("link"), F.xxhash64("link"))
    )
    is_unseen = _in_hash_sample(holdout.strangers, "stranger", "person")
    is_masked = is_unseen | (
        F.isnotnull("seq") & _in_hash_sample(holdout.withheld, "withheld", "seq")
    )
    role = (
        F.when(F.isnull("person"), "open")
        .when(~is_masked, "known")
        .when(_in_hash_sample(holdout.tested, "tested", "person"), "test")
        .otherwise("train")
    )
    key_hashes = [
        F.when(F.concat(*columns).isNotNull(), F.xxhash64(F.lit(key), *columns))
        for key, columns in _MATCH_KEYS.items()
    ]
    return records.select(
        "seq",
        "profile_link",
        "person",
        is_unseen.alias("stranger"),
        role.alias("role"),
        F.array(*key_hashes).alias("clues"),
    )


def _build_candidates(observations: DataFrame) -> DataFrame:
    """Return one row per reaction to match and ``candidate``, with the ``_FEATURES`` and the ``label`` if known."""
    match_keys = observations.select(
        "seq", "person", "role", F.posexplode("clues").alias("kind", "clue")
    )
    match_keys = match_keys.filter(F.isnotnull("clue"))
    support = match_keys.filter(F.isnotnull("person")).groupBy("clue", "person")
    support = support.agg(
        F.count("*").alias("seen"), F.count_if(F.col("role") == "known").alias("known")
    )

    def select_top_candidate(frequency: Column) -> Column:
        return F.struct(
            F.max_by(
                "person", F.when(frequency > 0, F.struct(frequency, "person"))
            ).alias("candidate"),
            F.try_divide(F.max(frequency), F.sum(frequency)).alias("share"),
            F.try_divide(F.lit(1), F.count_if(frequency > 0)).alias("rarity"),
        )

    top_candidates = support.groupBy("clue").agg(
        *[select_top_candidate(F.col(name)).alias(name) for name in ("seen", "known")]
    )
    top_candidate = F.when(F.col("role") == "open", F.col("seen")).otherwise(
        F.col("known")
    )
    features = [
        F.sum(
            F.when(F.col("kind") == key_index, top_candidate[measure]).otherwise(0.0)
        ).alias(f"{key}_{measure}")
        for key_index, key in enumerate(_MATCH_KEYS)
        for measure in ("share", "rarity")
    ]
    candidate = top_candidate["candidate"]
    return (
        match(
            match_keys.filter((F.col("role") != "known") & F.isnotnull("seq")),
            top_candidates,
            "clue",
        )
        .filter(candidate.isNotNull())
        .groupBy(
            "seq",
            "role",
            candidate.alias("candidate"),
            (candidate == F.col("person")).cast("int").alias("label"),
        )
        .agg(*features)
    )
