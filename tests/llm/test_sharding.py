"""Tests for jump consistent hashing against the published algorithm, and for slot assignment within shards."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from delaylens.llm.queries import document_shards
from delaylens.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from delaylens.operators.frames import create_literal_table
from tests.llm.corpus import (
    by_id,
    make_documents,
    plan_text,
    read_texts,
    with_clashing_columns,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(sizes) for n in range(sizes[s])
    ]


def test_jump_hash_matches_reference_without_overflow(spark):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    shard_counts = [1, 2, 8, 9, 24, 1000, 2**31 - 1]
    keys_df = create_literal_table(spark, [(key,) for key in keys], "key long")
    for key, *shards in keys_df.select(
        "key", *(jump_hash(F.col("key"), count) for count in shard_counts)
    ).collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_adding_shard_reassigns_proportional_share_to_new_shard_only(spark):
    reassigned_rows = find_reassigned_rows(
        spark.range(20_000).toDF("doc_id"), 9, 10
    ).collect()
    assert {row.new_shard for row in reassigned_rows} == {9}
    assert len(reassigned_rows) == pytest.approx(2000, rel=0.1)


def test_slots_do_not_depend_on_partitioning(spark):
    other_spark = spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", "7")
    results = (
        assign_shards(session.range(0, 500, 1, n).toDF("doc_id"), 5)
        for session, n in ((spark, 1), (other_spark, 6))
    )
    first, second = map(by_id, results)
    assert first == second
    assert_contiguous_slots(list(first.values()))


def test_assigns_slots_to_null_duplicate_and_skewed_keys_and_preserves_columns(spark):
    rows = [
        (None, "x"),
        (None, None),
        (1, "x"),
        (1, "x"),
        *((doc_id, "hot") for doc_id in range(2, 200)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "slot", F.lit("old")
    )
    sharded_df = assign_shards(docs, 4, key="text")
    assert sharded_df.columns == [*docs.columns[:-1], "shard", "slot"]
    result = sharded_df.collect()
    assert_contiguous_slots(result)
    assert len(result) == len(rows) and {row["_lane"] for row in result} == {"mine"}
    assert len({(row.text, row.shard) for row in result}) == 3


def test_empty_input_has_no_shards_and_invalid_shard_count_raises(spark):
    assert assign_shards(make_documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(make_documents(spark, []), 0)


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs = make_documents(spark, [f"text {i}" for i in range(60)])
    write_shards(docs, str(tmp_path / "shards"), 3)
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard", "slot"
    )
    assert by_id(stored_df) == by_id(assign_shards(docs, 3))


def test_document_shards_computes_sizes_and_checksums_without_python_udfs(
    spark, sample_folder
):
    shards_df = document_shards(spark, sample_folder)
    rows = by_id(shards_df)
    texts = read_texts(sample_folder)
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row.size, row.text_crc32) for doc_id, row in rows.items()
    } == expected
    assert all(row.grown_shard in (row.shard, 24) for row in rows.values())
    assert_contiguous_slots(list(rows.values()))
    assert not any(
        keyword in plan_text(shards_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
