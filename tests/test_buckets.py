"""Tests that bucketing the order facts and detail tables avoids shuffles without changing results."""

import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from delaylens.operators.sizing import (
    BUCKET_BYTES_SETTING,
    bucket_count,
    estimated_bytes,
)
from delaylens.plans import stages
from delaylens.sources import files
from delaylens.sources.tables import (
    read_stored,
    read_stored_with_buckets,
    stored_path,
    write_table,
)
from tests.comparison import assert_same_rows
from tests.marketplace import item, order, payment, review, write_marketplace

# Synthetic IDs: lowercase hex IDs that can be packed, plus formats that cannot.
IDS = [hashlib.md5(bytes([seed])).hexdigest() for seed in range(50)] + [
    "A" * 32,
    "sixteen letters!",
    "é ",
    "",
    None,
]
TABLES = {
    "market_orders": [
        order(key, index % 7 - 3) for index, key in enumerate(IDS[2:] + IDS[5:8])
    ],
    "market_customers": [
        {"customer_id": f"buyer {key}", "customer_unique_id": key} for key in IDS[::2]
    ],
    "order_items": [
        item(key, IDS[index % 4 - 1])
        for index, key in enumerate(IDS[:20] + IDS[25:] * 2)
    ],
    "order_reviews": [
        review(key, index % 5 or None) for index, key in enumerate(IDS[4:] + IDS[::3])
    ],
    "order_payments": [
        payment(key, float(index)) for index, key in enumerate(IDS[6:] + IDS[::5])
    ],
}


def run_stages(spark, input_folder: str, output_folder: str) -> list[stages.Checks]:
    return [
        stages.build_facts(spark, input_folder, output_folder),
        stages.measure_delay_impact(spark, input_folder, output_folder),
        stages.score_sellers(spark, output_folder),
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_marketplace(tmp_path_factory.mktemp("even"), **TABLES)


@pytest.fixture(scope="module")
def bucketed(cramped_spark, folder, tmp_path_factory):
    """Run three stages and return the output folder, their checks and the DataFrame written to each table."""
    output_folder = str(tmp_path_factory.mktemp("buckets") / "a seller's 100%")
    written_dfs = {}

    def write_table_spy(df, folder, table, *layout):
        written_dfs[table] = df
        return write_table(df, folder, table, *layout)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stages, "write_table", write_table_spy)
        return (
            output_folder,
            run_stages(cramped_spark, folder, output_folder),
            written_dfs,
        )


@pytest.mark.parametrize(
    "table, shuffles",
    [(stages.ORDER_FACTS, 4), (stages.DETAIL, 2), (stages.SELLER_TABLE, 2)],
)
def test_bucketed_facts_are_not_reshuffled_by_order_id(
    bucketed, capsys, table, shuffles
):
    bucketed[2][table].explain("formatted")
    assert (
        len(re.findall(r"Arguments: hashpartitioning", capsys.readouterr().out))
        == shuffles
    )


def test_bucketing_preserves_rows_and_checks(spark, folder, bucketed, tmp_path):
    output_folder, checks, _ = bucketed
    assert run_stages(spark, folder, str(tmp_path)) == checks
    assert read_stored_with_buckets(spark, str(tmp_path), stages.DETAIL)[1] is None
    for table in (
        name
        for stage in ("facts", "delays", "sellers")
        for name in stages.TABLES_OF_STAGE[stage]
    ):
        actual, expected = (
            read_stored(spark, path, table) for path in (output_folder, str(tmp_path))
        )
        assert actual.schema == expected.schema
        assert_same_rows(actual.collect(), expected.collect())


def test_writes_one_file_per_bucket_and_leaves_no_catalog_tables(spark, bucketed):
    for table in (stages.ORDER_FACTS, stages.DETAIL):
        part_files = list(Path(stored_path(bucketed[0], table)).glob("part-*"))
        assert (
            0
            < len(part_files)
            <= read_stored_with_buckets(spark, bucketed[0], table)[1].count
        )
    assert not spark.catalog.listTables("default", "delaylens_*")


def test_order_ids_and_timestamps_are_not_dictionary_encoded(bucketed):
    for table in (stages.ORDER_PRODUCTS, stages.DETAIL):
        largest_file = max(
            Path(stored_path(bucketed[0], table)).glob("part-*"),
            key=lambda path: path.stat().st_size,
        )
        columns = pq.read_metadata(largest_file).row_group(0).to_dict()["columns"]
        dict_encoded = {
            column["path_in_schema"]
            for column in columns
            if "DICTIONARY" in str(column["encodings"])
        }
        assert "price" in dict_encoded and not dict_encoded & {
            "order_id",
            "shipping_limit_date",
        }


@pytest.mark.parametrize("items, has_buckets", [(6, True), (60, False)])
def test_skewed_order_disables_bucketing_and_overwrites_old_buckets(
    cramped_spark, bucketed, tmp_path, items, has_buckets
):
    output_folder = str(tmp_path / "output")
    for table in (stages.ORDER_FACTS, stages.DETAIL):
        previous_df, buckets = read_stored_with_buckets(
            cramped_spark, bucketed[0], table
        )
        write_table(previous_df, output_folder, table, buckets=buckets)
    skewed_rows = {
        "market_orders": [order("hot")],
        "order_items": [item("hot")] * items,
        "order_payments": [payment("hot", 1.0)] * 6,
    }
    folder = write_marketplace(
        tmp_path,
        **{name: rows + skewed_rows.get(name, []) for name, rows in TABLES.items()},
    )
    stages.build_facts(cramped_spark, folder, output_folder)
    stages.measure_delay_impact(cramped_spark, folder, output_folder)
    detail_df, buckets = read_stored_with_buckets(
        cramped_spark, output_folder, stages.DETAIL
    )
    assert (
        buckets is None
        and bool(
            read_stored_with_buckets(cramped_spark, output_folder, stages.ORDER_FACTS)[
                1
            ]
        )
        == has_buckets
    )
    assert detail_df.filter("order_id = 'hot'").count() == items * 6
    assert_same_rows(
        detail_df.filter("NOT order_id <=> 'hot'").collect(), previous_df.collect()
    )


def test_truncated_bucket_metadata_falls_back_to_unbucketed_read(
    spark, bucketed, tmp_path
):
    facts_df, buckets = read_stored_with_buckets(spark, bucketed[0], stages.ORDER_FACTS)
    write_table(facts_df, str(tmp_path), "facts", buckets=buckets)
    files.write_text(
        spark, str(tmp_path / "facts.parquet" / "_buckets.json"), '{"key": "or'
    )
    unbucketed_df, buckets = read_stored_with_buckets(spark, str(tmp_path), "facts")
    assert buckets is None
    assert_same_rows(unbucketed_df.collect(), facts_df.collect())


def test_bucket_count_scales_with_table_size_and_can_be_disabled(spark):
    session = spark.newSession()
    cores = session.sparkContext.defaultParallelism
    session.conf.set(BUCKET_BYTES_SETTING, estimated_bytes(session.range(10**6)))
    assert [
        bucket_count(session.range(num_rows * cores)) for num_rows in (1, 10**6, 10**7)
    ] == [0, cores, 10 * cores]
    session.conf.set(BUCKET_BYTES_SETTING, 0)
    assert bucket_count(session.range(10**7)) == 0
