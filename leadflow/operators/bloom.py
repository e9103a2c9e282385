"""A distributed blocked Bloom filter, stored as a table so it never has to be collected on one node.

Each key sets bits in one block of four 64-bit words, and each block is a row. At sixteen keys per
block, the filter uses 2.5 bytes per key (including the block index) and has a false positive rate
of about 1 in 700.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.operators.joins import lookup

KEYS_PER_BLOCK = 16
_WORDS = ["word_0", "word_1", "word_2", "word_3"]

# ``blocks`` is constant across rows, so its storage cost in Parquet is negligible.
SCHEMA = schemas.struct(
    blocks=schemas.LONG, block=schemas.LONG, **dict.fromkeys(_WORDS, schemas.LONG)
)


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from the non-null values of ``key``. The result conforms to ``SCHEMA``."""
    keys = df.select(key).na.drop()
    num_blocks = (
        keys.select(F.approx_count_distinct(key, rsd=0.03)).first()[0] // KEYS_PER_BLOCK
        + 1
    )
    words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    bloom_df = keys.groupBy(_block(key, num_blocks).alias("block")).agg(*words)
    return bloom_df.select(
        F.lit(num_blocks).cast("bigint").alias("blocks"), "block", *_WORDS
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false if the key is definitely absent and true if it may be present."""
    num_blocks = bloom_df.select(F.max("blocks")).first()[0] or 1
    joined = lookup(
        df.withColumn("block", _block(key, num_blocks)),
        bloom_df.drop("blocks"),
        "block",
    )
    all_bits_set = reduce(
        and_,
        [
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bit_masks(key).items()
        ],
    )
    return joined.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(flag_col)
    )


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a two-bit mask per word, taking each bit position from six bits of a second hash."""
    hashed = F.xxhash64(F.lit("bits"), key)
    bits = [
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int"),
        )
        for n in range(2 * len(_WORDS))
    ]
    return {
        word: bits[2 * n].bitwiseOR(bits[2 * n + 1]) for n, word in enumerate(_WORDS)
    }
