"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

Each key seeds a pseudorandom generator that determines the shard counts at which the key jumps to the newest shard.
No hash ring or lookup table is needed. Scaling from n to n + 1 shards moves 1 / (n + 1) of the rows, all of them to
the new shard.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.functions.names import named, unique_column_name
from delaylens.llm.documents import bind_once
from delaylens.llm.grouping import num_range_buckets, with_exclusive_prefix_sum

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOOP_LENGTH = 8


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard index from 0 to ``num_shards`` - 1."""
    if not 1 <= num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be from 1 to 2^31 - 1, not {num_shards}"
        )

    def make_state(random: Column, shard: Column, next_shard: Column) -> Column:
        return F.struct(
            random.alias("random"),
            shard.cast("long").alias("shard"),
            next_shard.cast("long").alias("next"),
        )

    def jump(state: Column) -> Column:
        def next_state(random: Column) -> Column:
            jump_factor = F.lit(float(2**31)) / (F.shiftrightunsigned(random, 33) + 1)
            return make_state(random, state["next"], (state["next"] + 1) * jump_factor)

        return bind_once(_next_random(state["random"]), next_state)

    initial_state = make_state(key.cast("long"), F.lit(-1), F.lit(0))
    return _repeat_while(
        initial_state, lambda state: state["next"] < num_shards, jump, num_shards
    )["shard"].cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type, based only on its string value. All null keys share one shard."""
    key_col = named(key) if isinstance(key, str) else key
    return jump_hash(F.xxhash64(key_col.cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Rows with equal keys share a shard. Slots are ordered by a hash of ``doc_id``, giving a pseudorandom order that is
    deterministic across clusters. Every row gets its own slot; rows with duplicate or null ids get adjacent slots.
    Existing ``shard`` or ``slot`` columns are replaced. Empty input produces empty output.
    """
    bucket_col = unique_column_name(df, "lane")
    # Use a different hash from the shard hash, scaled so that each bucket covers a contiguous range of it.
    sort_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("slot"), F.col("doc_id").cast("long")), 32
    )
    sharded = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            bucket_col: F.shiftright(sort_hash * num_range_buckets(df), 32),
        }
    )
    indexed = with_exclusive_prefix_sum(
        sharded.drop("slot"),
        "slot",
        F.lit(1),
        "shard",
        [bucket_col],
        [sort_hash, "doc_id"],
    )
    return indexed.select(
        *map(named, df.drop("shard", "slot").columns), "shard", "slot"
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    sharded = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded.filter("shard != new_shard")


def write_shards(
    df: DataFrame, folder: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write ``assign_shards`` output to a new folder, partitioned by ``shard``, with a sorted slot range per file."""
    sharded = assign_shards(df, num_shards, key)
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _next_random(random: Column) -> Column:
    """Compute ``random * _LCG_MULTIPLIER + 1`` modulo 2^64 in 32-bit halves, since overflow raises in ANSI mode."""
    high_factor, low_factor = divmod(_LCG_MULTIPLIER + 2**31, 2**32)
    low_factor -= 2**31
    high = F.shiftright(random, 32)
    low = random.bitwiseAND(2**32 - 1)
    low_product = low * low_factor + 1
    high_product = high * low_factor + low * high_factor + F.shiftright(low_product, 32)
    return F.shiftleft(high_product, 32).bitwiseOR(low_product.bitwiseAND(2**32 - 1))


def _repeat_while(
    initial_state: Column,
    condition: Callable[[Column], Column],
    step: Callable[[Column], Column],
    max_steps: int,
) -> Column:
    """Emulate a while loop. ``aggregate`` cannot exit early, so short loops are nested and skipped once done."""

    def advance(state: Column) -> Column:
        if max_steps <= _LOOP_LENGTH:
            return step(state)
        return _repeat_while(state, condition, step, -(-max_steps // _LOOP_LENGTH))

    iterations = F.sequence(F.lit(1), F.lit(min(max_steps, _LOOP_LENGTH)))
    return F.aggregate(
        iterations,
        initial_state,
        lambda state, _: F.when(condition(state), advance(state)).otherwise(state),
    )
