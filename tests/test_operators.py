"""Test the operators against plain Spark or Python equivalents, including on skewed keys."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylens.operators.components import connected_components
from delaylens.operators.distribution import Distribution
from delaylens.operators.frames import (
    create_literal_table,
    pad_label_combinations,
    with_scalars,
)
from delaylens.operators.joins import HotKeys, fan_out_join, lookup_join
from delaylens.operators.membership import (
    FILTER_WORDS_SETTING,
    bloom_semi_join,
    bloom_anti_join,
    bloom_prefilter,
)
from delaylens.operators.quantiles import exact_quantiles, histogram_quantiles
from delaylens.operators.ranking import with_running_totals, top_n, top_n_per_group
from delaylens.sources.scratch import materialize
from tests.comparison import assert_same_rows


def make_skewed_rows(spark, column: str, hot_key, size: int = 300):
    """Build a DataFrame in which a third of the rows have ``hot_key`` and a sixth have a null key."""
    keys = [
        hot_key if index % 3 == 0 else None if index % 6 == 1 else index % 50
        for index in range(size)
    ]
    return create_literal_table(
        spark, zip(keys, range(size)), f"key int, {column} bigint"
    )


def partition_fractions(df) -> list[float]:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id()).collect())
    return [size / sizes.total() for size in sizes.values()]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("hot", [7, 999], ids=["listed", "unlisted"])
def test_lookup_join_matches_plain_join(cramped_spark, how, hot):
    df = make_skewed_rows(cramped_spark, "`line.number`", hot)
    lookup = create_literal_table(
        cramped_spark,
        ((key, str(key)) for key in [None, *range(40)]),
        "key int, name string",
    )
    assert_same_rows(
        lookup_join(df, lookup, "key", how).collect(),
        df.join(lookup, "key", how).collect(),
    )


def test_lookup_join_spreads_hot_key_across_partitions(cramped_spark):
    df = cramped_spark.range(4_000).selectExpr("id div 4000 AS key", "id")
    lookup = cramped_spark.range(100).selectExpr("id AS key", "-id AS found")
    assert max(partition_fractions(df.join(lookup, "key", "left"))) == 1
    assert max(partition_fractions(lookup_join(df, lookup, "key"))) < 0.4


@pytest.mark.parametrize("unique_parents", [True, False])
def test_fan_out_join_matches_chained_left_joins(cramped_spark, unique_parents):
    parents = make_skewed_rows(cramped_spark, "parent", 7, size=90).dropna()
    parents = (
        parents.groupBy("key").agg(F.min("parent").alias("parent"))
        if unique_parents
        else parents
    )
    first = make_skewed_rows(cramped_spark, "first", 7)
    second = make_skewed_rows(cramped_spark, "second", 8)
    expected = parents.join(first, "key", "left").join(second, "key", "left")
    assert_same_rows(
        fan_out_join(parents, [first, second], "key", unique_parents).collect(),
        expected.collect(),
    )


def test_fan_out_join_spreads_hot_key_across_partitions(cramped_spark):
    parents = cramped_spark.range(10).toDF("key")
    children = cramped_spark.range(4_000).selectExpr("id div 4000 AS key", "id")
    assert max(partition_fractions(parents.join(children, "key", "left"))) > 0.99
    assert max(partition_fractions(fan_out_join(parents, [children], "key"))) < 0.4


def test_fan_out_join_adds_no_rows_when_duplicates_leave_salt_buckets_empty(
    cramped_spark,
):
    parents = cramped_spark.range(7, 9).toDF("key")
    duplicates = cramped_spark.range(500, numPartitions=1).selectExpr(
        "7L AS key", "'same' AS child"
    )
    assert Counter(fan_out_join(parents, [duplicates], "key").collect()) == {
        (7, "same"): 500,
        (8, None): 1,
    }


def test_fan_out_join_does_not_replicate_orphan_rows(cramped_spark, monkeypatch):
    row_counts, original_copy = [], HotKeys.copy

    def spy_copy(*args):
        row_counts.append(original_copy(*args).count())
        return original_copy(*args)

    monkeypatch.setattr(HotKeys, "copy", spy_copy)
    children = [
        cramped_spark.range(1_001).selectExpr("id div 1000 AS key", f"id AS {name}")
        for name in "ab"
    ]
    assert fan_out_join(
        cramped_spark.range(1, 2).toDF("key"), children, "key"
    ).collect() == [(1, 1_000, 1_000)]
    assert max(row_counts) == 1_001


def test_fan_out_join_balances_row_explosion_with_default_config(spark):
    dfs = [
        spark.range(5_200).selectExpr("greatest(id - 199, 0) AS key", f"1 AS {name}")
        for name in "abc"
    ]
    joined = fan_out_join(dfs[0], dfs[1:], "key", unique_parents=False)
    count_exprs = F.expr("sum(a * b * c)"), F.expr("count_if(key = 0)")
    partition_stats = joined.groupBy(F.spark_partition_id()).agg(*count_exprs).collect()
    _, sizes, hot_key_counts = zip(*partition_stats)
    assert (sum(sizes), sum(hot_key_counts)) == (200**3 + 5_000, 200**3)
    assert max(sizes) < 1.25 * sum(sizes) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_hot_key_is_detected_in_highly_compressible_data(spark):
    df = materialize(
        spark.range(1_000_000, numPartitions=2).selectExpr("'same' AS key")
    )
    assert HotKeys.of(df, ["key"]).slice_counts.first()["_slices"] > 100


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(cramped_spark):
    df = cramped_spark.range(20_000).selectExpr(
        "'mine' AS _word", "nullif(id, 7) AS key"
    )
    keys = cramped_spark.range(0, 20_000, 10).selectExpr("int(id) AS key")
    assert 2_000 <= bloom_prefilter(df, keys, "key").count() < 2_020
    assert sorted(bloom_semi_join(df, keys, "key").collect()) == [
        ("mine", key) for key in range(0, 20_000, 10)
    ]
    assert (
        bloom_anti_join(df, keys, "key").where("key IS NULL OR key % 10 != 0").count()
        == 18_000
    )


@pytest.mark.parametrize("words", [1, 50], ids=["skipped", "crowded"])
def test_undersized_bloom_filter_does_not_change_join_results(cramped_spark, words):
    session = cramped_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(FILTER_WORDS_SETTING, words)
    df = session.range(2_000)
    keys = session.range(0, 2_000, 2)
    assert sorted(bloom_semi_join(df, keys, "id").collect()) == [
        (key,) for key in range(0, 2_000, 2)
    ]
    assert sorted(bloom_anti_join(df, keys, "id").collect()) == [
        (key,) for key in range(1, 2_000, 2)
    ]


@pytest.mark.parametrize("keys", [[], ["part"]], ids=["whole", "grouped"])
def test_exact_quantiles_match_numpy(cramped_spark, keys):
    df = cramped_spark.range(70_001).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN 'small' WHEN id % 3 = 0 THEN 'tied' END AS part",
        "CASE WHEN id % 11 > 0 THEN IF(id % 3 = 0, id % 5, xxhash64(id) / 1e15) END AS x",
    )
    values = df.dropna(subset="x").toPandas().fillna({"part": "null"})
    for row in exact_quantiles(
        df, keys, {"median": ("x", 0.5), "p90": ("x", 0.9), "top": ("x", 1.0)}
    ).collect():
        group = values[values.part == (row.part or "null")] if keys else values
        assert [row.median, row.p90, row.top] == pytest.approx(
            np.quantile(group.x, [0.5, 0.9, 1.0]), rel=1e-12
        )


def test_histogram_quantiles_interpolate_between_ranks(spark):
    counts = [
        ("a", 1, 1),
        ("a", 2, 1),
        ("a", 10, 1),
        ("a", None, 5),
        ("b", 0, 3),
        ("b", 4, 3),
        ("c", None, 1),
    ]
    histogram = create_literal_table(
        spark, counts, "key string, value int, weight bigint"
    )
    quantiles = histogram_quantiles(
        histogram, "key", "value", "weight", {"median": 0.5, "p90": 0.9}
    )
    assert_same_rows(
        quantiles.collect(), [("a", 2.0, 8.4), ("b", 2.0, 4.0), ("c", None, None)]
    )


def test_top_n_ranks_rows_in_sort_order(spark):
    assert top_n(spark.range(100), [F.desc("id")], 3).collect() == [
        (99, 1),
        (98, 2),
        (97, 3),
    ]


def test_top_n_per_group_ranks_across_partitions(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr("id = 5 AS alone", "id")
    ranked = top_n_per_group(df, ["alone"], [F.expr("id % 400").desc(), F.asc("id")], 3)
    assert_same_rows(
        ranked.collect(),
        [(True, 5, 1), (False, 399, 1), (False, 799, 2), (False, 398, 3)],
    )


def test_running_totals_accumulate_across_range_partitions(cramped_spark):
    df = cramped_spark.range(500).selectExpr("id", "id % 7 AS amount")
    totals = (
        with_running_totals(df, [F.desc("amount"), F.asc("id")], ["amount"])
        .orderBy(F.desc("amount"), "id")
        .collect()
    )
    assert [row.running_amount for row in totals] == list(
        accumulate(row.amount for row in totals)
    )
    assert {row.overall_amount for row in totals} == {
        sum(index % 7 for index in range(500))
    }


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_connected_components_of_long_chain_star_and_pair(request, session):
    vertices = [f"v{i}" for i in random.Random(0).sample(range(1_000), 262)]
    chain = vertices[:200]
    star = vertices[200:260]
    pair = vertices[260:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
        ("loop", "loop"),
    ]
    actual = connected_components(
        create_literal_table(
            request.getfixturevalue(session), edges, "a string, b string"
        )
    )
    members = (
        actual.groupBy("component")
        .agg(F.sort_array(F.collect_list("vertex")))
        .collect()
    )
    assert sorted(row[1] for row in members) == sorted(map(sorted, (chain, star, pair)))


def make_distribution(spark, values) -> Distribution:
    return Distribution(
        create_literal_table(spark, ((value,) for value in values), "x double"), "x"
    )


def test_histogram_and_density_match_numpy(spark):
    values = np.random.default_rng(0).beta(1, 5, 400).round(3) * 97 + 0.123
    distribution = make_distribution(spark, [*values, None])
    counts, edges = np.histogram(values, 25)
    assert_same_rows(
        distribution.histogram().collect(),
        zip(range(1, 26), edges.tolist(), edges[1:], counts.tolist()),
    )

    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert [
        row.density for row in distribution.density().orderBy("point").collect()
    ] == pytest.approx(kernels.mean(1))


def test_histogram_tolerates_rounding_error_at_bin_edge(spark):
    bins = (
        make_distribution(spark, [0.0, 28 - 1e-12, 100.0])
        .histogram()
        .where("count > 0")
    )
    assert sorted(row.bin for row in bins.collect()) == [1, 8, 25]


def test_constant_values_fall_in_middle_bin_and_have_no_density(spark):
    distribution = make_distribution(spark, [40.0, 40.0])
    assert_same_rows(
        distribution.histogram().where("count > 0").collect(), [(13, 39.98, 40.02, 2)]
    )
    assert distribution.density().isEmpty()


def test_pad_label_combinations_adds_missing_groups(spark):
    df = pad_label_combinations(
        create_literal_table(spark, [("a", 1)], "label string, x int"), label=["a", "b"]
    )
    assert_same_rows(
        df.groupBy("label").agg(F.count("x")).collect(), [("a", 1), ("b", 0)]
    )


def test_with_scalars_appends_values_to_every_row(spark):
    df = spark.range(3)
    assert with_scalars(df, df.agg(F.max("id").alias("top"))).collect() == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
