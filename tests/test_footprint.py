"""Tests that shuffle and storage optimizations reduce data size without changing results."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest

from delaylens.functions.ids import packed, unpack_ids
from delaylens.operators.frames import create_literal_table
from delaylens.orders import facts
from delaylens.plans import stages
from delaylens.plans.full_run import AnalysisRun
from delaylens.products.segments import build_product_details
from delaylens.sources.csv_files import COMPRESSION_SETTING, UNCOMPRESSED
from delaylens.sources.schemas import ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS
from delaylens.sources.tables import (
    CSV,
    export_as_csv,
    read_stored,
    read_tables,
    write_table,
)
from tests.comparison import assert_same_rows
from tests.marketplace import (
    item,
    order,
    payment,
    review,
    write_archive,
    write_marketplace,
)

HEX_ID = hashlib.md5(b"an order").hexdigest()


@pytest.fixture(scope="module")
def finished(spark, odd_folder, tmp_path_factory):
    """Return a completed analysis run from a session with no Parquet compression codec configured."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("run")
    session.conf.unset("spark.sql.parquet.compression.codec")
    analysis = AnalysisRun(
        session,
        write_archive(session, odd_folder, folder / "archive"),
        str(folder / "output"),
    )
    analysis.run()
    return analysis


def part_file_suffixes(folder) -> set[str]:
    return {"".join(path.suffixes[-2:]) for path in Path(folder).rglob("part-*")}


def test_packing_halves_hex_id_size_and_round_trips_all_ids(spark):
    sixteen_char_id = "sixteen letters!"
    ids = [
        HEX_ID,
        HEX_ID.upper(),
        HEX_ID + "\n",
        HEX_ID[1:],
        sixteen_char_id,
        sixteen_char_id.encode().hex(),
        "",
        " ",
        "é😀\0",
        None,
    ]
    df = create_literal_table(
        spark, [(text, text) for text in ids], "order_id string, `odd.name` string"
    )
    packed_ids = [row.order_id for row in packed(df).collect()]
    assert packed_ids[0] == bytes.fromhex(HEX_ID) and len(
        set(map(repr, packed_ids))
    ) == len(ids)
    unpacked_df = unpack_ids(packed(packed(df)))
    assert (unpacked_df.schema, unpacked_df.collect()) == (df.schema, df.collect())


def test_packed_ids_round_trip_through_salted_joins_and_column_renames(
    cramped_spark, tmp_path
):
    folder = write_marketplace(
        tmp_path,
        market_orders=[order(HEX_ID, 1), order(HEX_ID.upper(), 2), order("b", 3)],
        order_items=[item(HEX_ID)] * 60 + [item("b")],
        order_reviews=[review(HEX_ID, 4)] * 3,
        order_payments=[payment(HEX_ID, 5.0)] * 3,
    )
    orders, items, *other_tables = read_tables(
        cramped_spark, folder, ORDERS, ITEMS, REVIEWS, PAYMENTS
    )
    tables = orders, items.withColumn("customer_id", items.order_id), *other_tables

    def build_detail(orders, items, reviews, payments):
        return facts.with_reviews_and_payments(
            facts.order_facts(orders, items), reviews, payments
        )

    expected = build_detail(*tables)
    actual = unpack_ids(build_detail(*map(packed, tables)))
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def test_first_item_per_product_is_ordered_by_unpacked_order_id(spark, tmp_path):
    folder = write_marketplace(
        tmp_path, order_items=[item("f" * 32, price=1.0), item("g", price=2.0)]
    )
    items, products, reviews = read_tables(spark, folder, ITEMS, PRODUCTS, REVIEWS)
    assert (
        build_product_details(facts.build_order_products(items, products), reviews)
        .first()
        .price
        == 1.0
    )


def test_run_compresses_all_output(finished):
    assert part_file_suffixes(finished.cleaned_folder) == {".csv.gz"}
    assert (
        part_file_suffixes(finished.typed_folder)
        == part_file_suffixes(finished.analytics_folder)
        == {".zstd.parquet"}
    )
    part_file = next(
        Path(finished.cleaned_folder, f"{ITEMS}_cleaned.csv").glob("part-*")
    )
    assert gzip.decompress(part_file.read_bytes()).startswith(
        b"order_id,order_item_id,"
    )
    assert "binary" not in dict(finished.table(stages.DETAIL).dtypes).values()


def test_resumed_run_reuses_compressed_output_and_compresses_new_output(finished):
    sellers = finished.table(stages.SELLER_TABLE).collect()
    cleaned_files = set(Path(finished.cleaned_folder).rglob("part-*.gz"))
    Path(
        finished.analytics_folder, f"{stages.SELLER_TABLE}.parquet", "_SUCCESS"
    ).unlink()
    finished.run(resume=True)
    assert set(Path(finished.cleaned_folder).rglob("part-*")) == cleaned_files
    assert part_file_suffixes(finished.output_folder) == {".csv.gz", ".zstd.parquet"}
    assert_same_rows(finished.table(stages.SELLER_TABLE).collect(), sellers)


def test_csv_tables_are_written_as_compressed_part_files_of_bounded_size(
    spark, tmp_path
):
    df = spark.range(150_000, numPartitions=1).selectExpr(
        "id", "IF(id % 1000 = 0, 'é,\"\\r\\n', 'plain') AS note"
    )
    write_table(df, str(tmp_path), "notes", CSV)
    assert [
        gzip.decompress(path.read_bytes())[:8] for path in tmp_path.rglob("part-*")
    ] == [b"id,note\n"] * 2
    assert (
        sorted(read_stored(spark, str(tmp_path), "notes", CSV).collect())
        == df.collect()
    )


def test_csv_is_uncompressed_on_export_or_when_configured(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(COMPRESSION_SETTING, UNCOMPRESSED)
    write_table(session.range(1, numPartitions=1), str(tmp_path / "text"), "asked", CSV)
    write_table(spark.range(1, numPartitions=1), str(tmp_path / "stored"), "exported")
    export_as_csv(spark, str(tmp_path / "stored"), str(tmp_path / "text"))
    assert [path.read_text() for path in (tmp_path / "text").rglob("part-*")] == [
        '"id"\n"0"\n'
    ] * 2


def test_product_join_and_aggregation_share_one_items_shuffle(
    spark, odd_folder, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    build_product_details(
        *read_tables(session, odd_folder, ITEMS, REVIEWS, PRODUCTS)
    ).explain("formatted")
    shuffle_keys = re.findall(
        r"Arguments: hashpartitioning\((\w+)", capsys.readouterr().out
    )
    assert shuffle_keys == ["order_id", "order_id", "product_id", "product_id"]


def test_deferring_product_join_preserves_results(cramped_spark, odd_folder):
    items, reviews, products = read_tables(
        cramped_spark, odd_folder, ITEMS, REVIEWS, PRODUCTS
    )
    products_with_duplicates = products.union(
        products.filter("pmod(hash(product_id), 2) = 0")
    )
    expected = build_product_details(
        facts.build_order_products(items, products_with_duplicates), reviews
    ).collect()
    assert_same_rows(
        build_product_details(items, reviews, products_with_duplicates).collect(),
        expected,
    )
