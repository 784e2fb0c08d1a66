"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle, and never
splits the right side of a left join. The joins here usually involve an aggregate or fan out to the
right, so they are salted explicitly: sampling detects the hot keys, their rows are spread across salt buckets,
and matching rows on the other side are replicated to every bucket. The sample only affects partitioning; every
row is joined. Without hot keys the plan is a regular join.

When a key repeats on several sides, a few hundred rows per side produce millions. Sampling cannot detect that, so
such keys are counted exactly, and each side gets its own salt column.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.functions.ids import repartition_by_id
from delaylens.functions.names import named
from delaylens.operators.frames import union_by_name
from delaylens.operators.sizing import fits_broadcast, fits_one_task, rows_per_task
from delaylens.session import parallel_map
from delaylens.sources.scratch import materialize

# Caps the broadcast list of hot keys. Any key past the cap holds under 1/50,000 of the rows and joins unsalted.
_MAX_HOT_KEYS = 50_000
_MAX_SALTS = 100_000
# Salt buckets are hash-partitioned across tasks, so it takes many small buckets to balance the load.
_SALTS_PER_TASK = 16
_CELLS_PER_TASK = 64
_SAMPLED_ROWS_PER_TASK = 100


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one join (left, inner, semi or anti) against a lookup table with unique keys.

    If ``df`` is expensive to compute, pass the stored table it derives from as ``sampled_from``;
    that table is then sampled for hot keys instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    sample_source = df if sampled_from is None else sampled_from
    # A broadcast join does not shuffle the rows, so it needs no salting.
    hot_keys = (
        None
        if fits_one_task(sample_source) or fits_broadcast(lookup_df)
        else HotKeys.of(sample_source, join_keys)
    )
    if hot_keys is None:
        return df.join(lookup_df, join_keys, how)
    return (
        hot_keys.deal(df, "_slice")
        .join(hot_keys.copy(lookup_df, "_slice"), [*join_keys, "_slice"], how)
        .drop("_slice")
    )


def fan_out_join(
    parents: DataFrame,
    children: Sequence[DataFrame],
    key: str,
    unique_parents: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Left-join each child table in turn, keeping every combination of their rows.

    Pass ``buckets`` when there are no hot keys and ``parents`` is already split into that many partitions by the
    unpacked key. Only the child tables are then shuffled.
    """
    if buckets:
        for child in children:
            parents = parents.join(repartition_by_id(child, key, buckets), key, "left")
        return parents

    sides = [parents, *children]
    spark = parents.sparkSession
    is_many_to_many = len(children) > 1 or not unique_parents
    detected_hot_keys = (
        HotKeys.of_product(sides, key)
        if is_many_to_many
        else [None, HotKeys.of(children[0], [key])]
    )
    hot_keys_by_side = {
        index: hot_keys
        for index, hot_keys in enumerate(detected_hot_keys)
        if hot_keys is not None
    }
    # A key with no parent row produces no output, so avoid replicating its rows in the other child tables.
    keys_to_replicate = {
        index: hot_keys.found_in(parents) if len(children) > 1 else hot_keys
        for index, hot_keys in hot_keys_by_side.items()
    }

    def salt_side(side_index: int) -> DataFrame:
        side = sides[side_index]
        if hot_keys := hot_keys_by_side.get(side_index):
            add_salt = hot_keys.deal_in_turn if is_many_to_many else hot_keys.deal
            side = add_salt(side, f"_slice_{side_index}").withColumn(
                f"_met_{side_index}", F.lit(True)
            )
        for index in hot_keys_by_side.keys() - {side_index}:
            side = keys_to_replicate[index].copy(side, f"_slice_{index}")
        return side

    sides = parallel_map(spark, salt_side, range(len(sides)))
    salt_columns = [f"_slice_{index}" for index in hot_keys_by_side]
    # A shuffle join needs this repartition anyway; a broadcast join would fan out within the existing partitions.
    # Without an explicit partition count, AQE would coalesce partitions based on their size before the fan-out.
    partition_args = (
        [int(spark.conf.get("spark.sql.shuffle.partitions"))] if salt_columns else []
    )
    joined = sides[0].repartition(*partition_args, key, *salt_columns)
    for side in sides[1:]:
        joined = joined.join(side, [key, *salt_columns], "left")

    # A hot key always has rows, so drop replicated parent rows that landed in an empty salt bucket.
    for index, hot_keys in hot_keys_by_side.items():
        joined = hot_keys.with_slice_count(joined).filter(
            f"_met_{index} OR _slices = 1"
        )
        joined = joined.drop(f"_met_{index}", f"_slice_{index}", "_slices")
    return joined


@dataclass(frozen=True)
class HotKeys:
    """Join keys that exceed the per-task row budget, with the number of salt buckets (slices) each needs."""

    key: Column
    slice_counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys | None":
        if fits_one_task(df):
            return None
        key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
        row_budget = rows_per_task(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / row_budget)
        salt_counts = (
            df.select(key.alias("_hot_key"))
            .sample(fraction, seed=0)
            .groupBy("_hot_key")
            .agg((F.count("*") / (row_budget * fraction)).alias("tasks"))
            .filter("tasks > 1")
            .selectExpr(
                "_hot_key",
                f"int(least(tasks * {_SALTS_PER_TASK}, {_MAX_SALTS})) AS _slices",
            )
            .orderBy(F.desc("_slices"))
            .limit(_MAX_HOT_KEYS)
            .toArrow()
        )
        return (
            cls(key, df.sparkSession.createDataFrame(salt_counts))
            if salt_counts.num_rows
            else None
        )

    @classmethod
    def of_product(cls, sides: Sequence[DataFrame], key: str) -> "list[HotKeys | None]":
        """Compute per-side salt counts that split each hot key's cross product into cells well below the task budget."""
        spark = sides[0].sparkSession
        indexes = range(len(sides))
        row_budget = rows_per_task(spark)
        keys_df = union_by_name(
            sides[index].selectExpr(f"{key} AS _hot_key", f"{index} AS side")
            for index in indexes
        )

        def find_oversized_groups(group_key: Column) -> DataFrame:
            return (
                keys_df.groupBy(group_key)
                .agg(
                    *(
                        F.expr(
                            f"double(greatest(count_if(side = {index}), 1)) AS rows_{index}"
                        )
                        for index in indexes
                    )
                )
                .withColumn(
                    "combinations",
                    F.expr(" * ".join(f"rows_{index}" for index in indexes)),
                )
                .filter(F.col("combinations") > row_budget)
            )

        # Collisions only increase counts, so if no hash is over budget, no key is, and the keys need not be shuffled.
        if not find_oversized_groups(F.hash("_hot_key")).count():
            return [None] * len(sides)
        cell_count_sql = f"least(combinations * {_CELLS_PER_TASK} / {row_budget}, combinations, {_MAX_SALTS})"
        # Raise each side's row count to the same power, so that the salt counts multiply to the cell count.
        salt_count_exprs = (
            f"int(round(pow(rows_{index}, log(combinations, {cell_count_sql})))) AS slices_{index}"
            for index in indexes
        )
        salt_counts = (
            find_oversized_groups(F.col("_hot_key"))
            .orderBy(F.desc("combinations"))
            .limit(_MAX_HOT_KEYS)
            .selectExpr("_hot_key", *salt_count_exprs)
            .toArrow()
        )

        def get_side_hot_keys(index: int) -> "HotKeys | None":
            side_salt_counts = (
                salt_counts.select([0, index + 1])
                .rename_columns(["_hot_key", "_slices"])
                .filter(pc.field("_slices") > 1)
            )
            return (
                cls(F.col(key), spark.createDataFrame(side_salt_counts))
                if side_salt_counts.num_rows
                else None
            )

        return list(map(get_side_hot_keys, indexes))

    def found_in(self, df: DataFrame) -> "HotKeys":
        """Return the subset of these hot keys that occur in ``df``."""
        matched_keys = (
            df.select(self.key.alias("_hot_key"))
            .join(F.broadcast(self.slice_counts), "_hot_key")
            .distinct()
        )
        return HotKeys(
            self.key, df.sparkSession.createDataFrame(matched_keys.toArrow())
        )

    def deal(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hash.

        Hashing the content spreads distinct rows, and hashing the partition ID spreads duplicates. Both are stable
        across task retries, unlike a random salt. Floats are excluded because the last bit of a sum may change.
        """
        stable_columns = (
            named(name) for name, dtype in df.dtypes if dtype not in ("double", "float")
        )
        row_hash = F.xxhash64(F.spark_partition_id(), *stable_columns)
        salt = F.when(
            F.col("_slices") > 1, F.pmod(row_hash, "_slices").cast("int")
        ).otherwise(0)
        return (
            self.with_slice_count(df, null_is_a_key=True)
            .withColumn(salt_column, salt)
            .drop("_slices")
        )

    def deal_in_turn(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Assign salts round-robin to spread duplicates evenly too. Hot rows are materialized for deterministic retries."""
        with_salt_counts = self.with_slice_count(df, null_is_a_key=True)
        salt = F.pmod(
            F.monotonically_increasing_id() + F.hash(F.spark_partition_id()), "_slices"
        ).cast("int")
        salted_df = materialize(
            with_salt_counts.filter("_slices > 1")
            .sortWithinPartitions(self.key)
            .withColumn(salt_column, salt)
        )
        return (
            with_salt_counts.filter("_slices = 1")
            .withColumn(salt_column, F.lit(0))
            .unionByName(salted_df)
            .drop("_slices")
        )

    def copy(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        all_salts = F.expr("explode(sequence(0, _slices - 1))")
        return (
            self.with_slice_count(df).withColumn(salt_column, all_salts).drop("_slices")
        )

    def with_slice_count(self, df: DataFrame, null_is_a_key: bool = False) -> DataFrame:
        is_hot = (
            self.key.eqNullSafe(F.col("_hot_key"))
            if null_is_a_key
            else self.key == F.col("_hot_key")
        )
        return (
            df.join(F.broadcast(self.slice_counts), is_hot, "left")
            .drop("_hot_key")
            .fillna(1, ["_slices"])
        )
