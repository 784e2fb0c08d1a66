"""Filter a large table by a key set of any size, without shuffling the whole table.

The keys are aggregated into a Bloom filter of 64-bit words, which is broadcast. The filter has a fixed number of
words, so more keys raise the false positive rate but never increase its size or cause false negatives. Key sets that
would saturate the filter fall back to a regular join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.functions.names import named, unique_column_name
from delaylens.operators.sizing import estimated_bytes, fits_broadcast

FILTER_WORDS_SETTING = "spark.delaylens.filterWords"

# Caps the broadcast row count. This many words give a 3% false positive rate at 8 million keys.
_DEFAULT_WORDS = 2**20
_BITS_PER_KEY = 4
_SATURATING_BYTES_PER_WORD = 1024


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return all rows whose key occurs in the stored table ``keys_df``, plus possible false positives."""
    return (
        df
        if _would_saturate(keys_df)
        else _apply_bloom_filter(df, keys_df, on, "left_semi")
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return rows whose key occurs in ``keys_df``. Only rows that pass the Bloom filter are shuffled."""
    candidates = df if fits_broadcast(keys_df) else bloom_prefilter(df, keys_df, on)
    return candidates.join(keys_df, on, "left_semi").select(*map(named, df.columns))


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return rows whose key is null or not in ``keys_df``. Only rows that pass the Bloom filter are shuffled."""
    if fits_broadcast(keys_df) or _would_saturate(keys_df):
        return df.join(keys_df, on, "left_anti").select(*map(named, df.columns))
    false_positives = bloom_prefilter(df, keys_df, on).join(keys_df, on, "left_anti")
    return _apply_bloom_filter(df, keys_df, on, "left_anti").unionByName(
        false_positives
    )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    join_keys = [on] if isinstance(on, str) else on
    key_hash = F.xxhash64(
        *(named(name).cast(df.schema[name].dataType) for name in join_keys)
    )
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(_words(keys_df)))
    one = F.lit(1).cast("long")
    # Only the lowest six bits of the shift amount are used.
    bits = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, 6 * n) % 64)
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(Column.bitwiseOR, bits)

    word_column = unique_column_name(df, "word")
    bits_column = unique_column_name(df, "bits")
    bloom_filter = keys_df.groupBy(word_index.alias(word_column)).agg(
        F.bit_or(mask).alias(bits_column)
    )
    might_contain = (word_index == F.col(word_column)) & (
        F.col(bits_column).bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def _would_saturate(keys_df: DataFrame) -> bool:
    return estimated_bytes(keys_df) > _words(keys_df) * _SATURATING_BYTES_PER_WORD


def _words(keys_df: DataFrame) -> int:
    return int(keys_df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(_DEFAULT_WORDS)))
