"""Mix data sources to target weights, with exact word budgets.

Each source's documents are ordered by a pseudorandom hash key. The source is repeated for as many full
epochs as its budget allows, and the final epoch stops when the cumulative word count reaches the budget.
Cumulative sums are computed within key ranges and offset by the totals of the preceding ranges, so
even a very large source is distributed across all tasks. Document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.text import NOT_SPACE, SPACE, words
from leadflow.operators.joins import match
from leadflow.operators.sequences import with_global_row_number
from leadflow.scratch import materialize, materialize_with_metrics
from leadflow.session import apply_defaults, get_shuffle_partitions

_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a sequence
    assigned cyclically to the sources in code point order, nulls last. The total budget is
    ``total_share`` times the corpus word count, allocated by weight. Each source is capped at ``max_epochs``
    times its own word count; any excess is redistributed by weight among sources still below their cap.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < float("inf")
            for value in (*weights, self.total_share, self.max_epochs)
        ):
            raise ValueError(
                "a recipe needs weights, and all its numbers must be finite and not negative"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many words each document contributes to the mix, returning one row per row of ``docs``.

    The columns are ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the source's word budget),
    ``taken`` (words sampled across all epochs), ``source`` and ``offset`` (preceding words in the source).
    For each source, ``taken`` sums to the rounded target. The result is independent of partitioning.

    Null text counts as zero words, and null is a valid source or id. Rows with the same id, text
    and source share an offset and are sampled identically: if the budget ends there, each contributes the
    same number of words, rounded down. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    offsets = _assign_offsets(docs, config, id_col, text_col, source_col)
    n_words = F.col("epochs") * F.col("size") + _share(F.col("size"))
    return offsets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_words.alias("taken"),
        F.col("source.name").alias("source"),
        "offset",
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row of ``docs`` once per epoch that samples it.

    The copy that exhausts a source's budget is truncated after its last sampled word. All other values
    are preserved, regardless of column names. Documents with no words are dropped.
    """
    offsets = _assign_offsets(docs, config, id_col, text_col, source_col)
    cutoff_docs = offsets.filter("offset <= rest AND rest < offset + tied_size")
    cutoffs = materialize(
        cutoff_docs.select(
            "source",
            "epochs",
            "rest",
            "offset",
            "tied_size",
            F.col("key").alias("cut_key"),
        ).distinct()
    )
    keyed_docs = docs.filter(F.col(text_col).rlike(NOT_SPACE)).select(
        *_sampling_keys(config, id_col, text_col, source_col),
        F.struct("*").alias("row"),
    )
    text = F.col("row")[text_col]
    with_counts = match(keyed_docs, cutoffs, "source").select(
        "row",
        (F.col("epochs") + (F.col("key") < F.col("cut_key")).cast("long")).alias(
            "whole"
        ),
        F.when(F.col("key") == F.col("cut_key"), _share(F.size(words(text))))
        .otherwise(0)
        .alias("last_words"),
    )
    n_copies = (F.col("whole") + F.sign("last_words")).cast("int")
    copies = with_counts.select(
        "*",
        F.posexplode(F.array_repeat(F.lit(True), n_copies)).alias("copy", "present"),
    )
    words_with_whitespace = F.split(text, f"(?<={NOT_SPACE})(?={SPACE})")
    truncated_text = F.array_join(
        F.slice(words_with_whitespace, 1, F.col("last_words").cast("int")), ""
    )
    output_text = F.when(F.col("copy") < F.col("whole"), text).otherwise(truncated_text)
    return copies.select(
        *[
            (output_text if name == text_col else F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _sampling_keys(
    config: MixConfig, id_col: str, text_col: str, source_col: str
) -> list[Column]:
    """Return ``source``, wrapped in a struct for null-safe joins, and a non-negative pseudorandom ``key``."""
    key = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), id_col, text_col), 1)
    return [
        F.struct(F.col(source_col).cast("string").alias("name")).alias("source"),
        key.alias("key"),
    ]


def _share(word_count: Column) -> Column:
    """Return the number of words a document contributes to its source's final, partial epoch."""
    key_budget = F.least(
        F.greatest(F.col("rest") - F.col("offset"), F.lit(0)), F.col("tied_size")
    )
    return F.call_function(
        "div",
        word_count.cast("decimal(19)") * key_budget,
        F.greatest("tied_size", F.lit(1)),
    )


def _assign_offsets(
    docs: DataFrame, config: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    """Compute each document's ``size``, ``offset``, ``tied_size`` (words in all rows with its key) and source budget."""
    spark = apply_defaults(docs.sparkSession)
    word_count = F.size(words(text_col)).cast("long").alias("size")
    doc_sizes, metrics = materialize_with_metrics(
        docs.select(
            F.col(id_col).alias("doc_id"),
            word_count,
            *_sampling_keys(config, id_col, text_col, source_col),
        ),
        size=F.sum("size"),
    )
    range_bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(spark) - 1
    ).bit_length()
    doc_sizes = doc_sizes.withColumn("range", F.shiftright("key", 63 - range_bits))

    ranges = materialize(
        doc_sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    )
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budgets = _compute_source_budgets(sources, config, metrics["size"] or 0)
    cumulative_size = F.sum("range_size").over(
        Window.partitionBy("source").orderBy("range")
    )
    range_offsets = ranges.withColumn(
        "start", cumulative_size - F.col("range_size")
    ).join(budgets, "source")

    range_window = Window.partitionBy("source", "range").orderBy("key")
    cumulative = doc_sizes.select(
        "*",
        F.sum("size").over(range_window).alias("through"),
        F.sum("size")
        .over(range_window.rangeBetween(Window.currentRow, Window.currentRow))
        .alias("tied_size"),
    )
    return cumulative.join(range_offsets, ["source", "range"]).withColumn(
        "offset", F.expr("start + through - tied_size")
    )


def _compute_source_budgets(
    sources: DataFrame, config: MixConfig, corpus_size: int
) -> DataFrame:
    """Compute each source's ``target`` word count and split it into full ``epochs`` and a remainder, ``rest``."""
    weighted = materialize(_assign_weights(sources, config.weights))
    max_words = F.col("source_size") * float(config.max_epochs)
    scale = _solve_words_per_weight(
        weighted.withColumn("ceiling", max_words), config.total_share * corpus_size
    )
    target = F.least(max_words, F.col("weight") * scale)
    budget = F.least(F.floor(target + 0.5), F.floor(max_words))
    epoch_size = F.greatest("source_size", F.lit(1))
    return weighted.select(
        "source",
        "source_size",
        target.alias("target"),
        F.call_function("div", budget, epoch_size).alias("epochs"),
        (budget % epoch_size).alias("rest"),
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight that exhaust ``budget``, capping each source at its ``ceiling``."""
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * scale
        aggs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("ceiling"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*aggs).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return scale
        scale = max(scale, (budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    ranked = with_global_row_number(sources, F.col("source.name").asc_nulls_last())
    return ranked.select(
        *sources.columns,
        weight_array[(F.col("place") - 1) % len(weights)].alias("weight"),
    )
