"""Small marketplace test datasets. All ids, names and comments are synthetic, and many are deliberately invalid."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from delaylens.session import parallel_map
from delaylens.sources.csv_files import write_csv
from delaylens.sources.schemas import (
    APPROVED,
    ARCHIVE_TABLES,
    DELIVERED,
    EXPORTED_COLUMNS,
    PROMISED,
    PURCHASED,
    SHIPPED,
)
from delaylens.sources.tables import read_raw_tables

_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "double": "float64",
    "timestamp_ntz": "timestamp[us]",
}

INVALID_TIMES = (
    None,
    "",
    "NaN",
    "soon",
    "2023-02-30 10:00:00",
    "2023-03-01",
    "2023-03-01T10:00:00",
    "01/03/2023 10:00:00",
    " 2023-03-01 10:00:00",
    "2023-03-01 10:00:00\n",
    "2023-03-01 24:00:00",
    "2023-03-01 10:00:60",
    "0000-00-00 00:00:00",
    "2023-3-1 10:00:00",
    "2023-03-01 10:00:0Z",
    "2023-03-01 10:00:00.5",
    "２０２３-03-01 10:00:00",
)
EDGE_CASE_COMMENTS = (
    None,
    "",
    "NA",
    " NA",
    "none",
    "late, and broken",
    'said "soon"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "blank\n\nline",
    '",\n"',
    "  padded  ",
    "\t",
    "#hash",
    "😀 não",
    'nul\x00, "\x00"',
    "\ufeffmarks\uffff,\u2028",
    "word " * 5_000,
)


def order(
    order_id: str,
    delay: int | None = 0,
    purchased: str = "2023-01-01 12:00:00",
    **columns,
) -> dict:
    """Build an order due 120 days after purchase and delivered ``delay`` days late (undelivered if None)."""
    purchased_at = datetime.fromisoformat(purchased)
    timestamps = {
        PURCHASED: purchased_at,
        APPROVED: purchased_at + timedelta(hours=1),
        SHIPPED: purchased_at + timedelta(days=1),
        DELIVERED: (
            None if delay is None else purchased_at + timedelta(days=120 + delay)
        ),
        PROMISED: purchased_at + timedelta(days=120),
    }
    timestamp_strings = {
        name: timestamp and str(timestamp) for name, timestamp in timestamps.items()
    }
    return {
        "order_id": order_id,
        "customer_id": f"buyer {order_id}",
        "order_status": "delivered",
        **timestamp_strings,
        **columns,
    }


def item(order_id: str, seller_id="s", product_id="p", price=10.0, **columns) -> dict:
    defaults = {
        "order_item_id": 1,
        "shipping_limit_date": "2023-01-05 00:00:00",
        "freight_value": 0.0,
    }
    return {
        "order_id": order_id,
        "seller_id": seller_id,
        "product_id": product_id,
        "price": price,
        **defaults,
        **columns,
    }


def review(order_id: str, score: int | None, **columns) -> dict:
    timestamps = dict.fromkeys(
        ("review_creation_date", "review_answer_timestamp"), "2023-06-01 00:00:00"
    )
    return {
        "review_id": f"review of {order_id}",
        "order_id": order_id,
        "review_score": score,
        **timestamps,
        **columns,
    }


def payment(order_id: str, value: float | None, **columns) -> dict:
    defaults = {
        "payment_sequential": 1,
        "payment_type": "card",
        "payment_installments": 1,
    }
    return {"order_id": order_id, "payment_value": value, **defaults, **columns}


def update(change_id: int, export_day_offset: int, order_row: dict) -> dict:
    return {
        "change_id": change_id,
        "exported_at": datetime(2024, 1, 1) + timedelta(days=export_day_offset),
        **order_row,
    }


def write_rows(path: Path, table: str, rows) -> None:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[spark_type]
            for name, spark_type in EXPORTED_COLUMNS[table].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_marketplace(folder: Path, **tables) -> str:
    """Write every marketplace table as Parquet. Omitted tables are written empty."""
    for table in EXPORTED_COLUMNS:
        write_rows(folder / f"{table}.parquet", table, tables.pop(table, ()))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def write_archive(spark: SparkSession, folder: str, archive: Path) -> str:
    """Export the tables in ``folder`` as the CSV archive that the cleaning job reads."""
    tables = read_raw_tables(spark, folder, *ARCHIVE_TABLES)
    parallel_map(
        spark,
        lambda name: write_csv(tables[name], str(archive / f"{name}.csv")),
        tables,
    )
    return str(archive)


def make_dirty_marketplace(seed: int = 0, size: int = 300) -> dict[str, list[dict]]:
    """Generate tables with nulls, NaNs, null markers, duplicates and orphaned foreign keys.

    Keys are skewed: one hot value accounts for about a third of each randomly generated key.
    """
    rng = random.Random(seed)

    def maybe_corrupt(value, *dirty_values, probability=0.025):
        return rng.choice(dirty_values) if rng.random() < probability else value

    def make_skewed_key(prefix: str, count: int, hot_index: int = 0) -> str:
        return (
            f"{prefix}{hot_index if rng.random() < 1 / 3 else rng.randrange(count + 2)}"
        )

    def make_amount() -> float | None:
        return maybe_corrupt(rng.randrange(100, 20_000) / 100, None, math.nan, 0.0)

    def make_address(prefix: str) -> dict:
        return {
            f"{prefix}_zip_code_prefix": maybe_corrupt(
                make_skewed_key("", 12).zfill(5), "NA", "99999"
            ),
            f"{prefix}_city": maybe_corrupt(
                rng.choice(["são luz", "são luz", "SÃO LUZ", "porto ", "porto"]),
                None,
                "null",
            ),
            f"{prefix}_state": maybe_corrupt(make_skewed_key("S", 3), None),
        }

    def make_random_order(order_id: str) -> dict:
        purchased_at = datetime(2022, 1, 1) + timedelta(
            seconds=rng.randrange(730 * 86_400)
        )
        promised_date = purchased_at.replace(hour=0, minute=0, second=0) + timedelta(
            days=maybe_corrupt(rng.randint(8, 25), 130)
        )
        timestamps = {
            PURCHASED: purchased_at,
            APPROVED: purchased_at + timedelta(seconds=rng.randint(-3_600, 200_000)),
            SHIPPED: purchased_at + timedelta(seconds=rng.randint(0, 500_000)),
            DELIVERED: purchased_at
            + timedelta(
                seconds=rng.randint(
                    -50_000, maybe_corrupt(2_000_000, 9_000_000, probability=0.1)
                )
            ),
            PROMISED: promised_date,
        }
        return {
            "order_id": order_id,
            "customer_id": maybe_corrupt(make_skewed_key("c", size), None),
            "order_status": maybe_corrupt(
                "delivered",
                "shipped",
                "Shipped",
                "canceled",
                "N/A",
                None,
                probability=0.08,
            ),
            **{
                name: maybe_corrupt(str(timestamp), *INVALID_TIMES)
                for name, timestamp in timestamps.items()
            },
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 20)
        return rng.sample(rows, len(rows))

    # The hot-key orders are valid so they appear in every report. 02:30 on 12 March 2023 is in New York's DST gap.
    orders = [
        order("o0", 2),
        order("o1", 9, "2023-03-12 02:30:00"),
        order("o2", -3, "2022-11-06 01:30:00"),
    ]
    orders += [
        order(f"o{3 + index}", delay)
        for index, delay in enumerate((-100, -99, 0, 1, 3, 4, 7, 8, 30, 31))
    ]
    orders += [make_random_order(f"o{index}") for index in range(len(orders), size)]
    size_fields = (
        "name_length",
        "description_length",
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
    )
    return {
        "market_orders": orders,
        "market_customers": [
            {
                "customer_id": f"c{index}",
                "customer_unique_id": maybe_corrupt(
                    make_skewed_key("u", size // 2), None
                ),
                **make_address("customer"),
            }
            for index in range(size)
        ],
        "order_items": add_duplicates(
            [
                item(
                    make_skewed_key("o", size),
                    maybe_corrupt(
                        make_skewed_key("s", size // 6), None, "Ｓ", "😀", "s1 "
                    ),
                    maybe_corrupt(make_skewed_key("p", size // 3), None),
                    make_amount(),
                    order_item_id=rng.randint(1, 3),
                    shipping_limit_date=maybe_corrupt(
                        f"{rng.randint(2022, 2023)}-07-01 08:00:00", *INVALID_TIMES
                    ),
                    freight_value=make_amount(),
                )
                for _ in range(2 * size)
            ]
        ),
        "order_payments": add_duplicates(
            [
                payment(
                    make_skewed_key("o", size, hot_index=2),
                    make_amount(),
                    payment_type=maybe_corrupt(
                        rng.choice(["card", "Card", "slip"]), None
                    ),
                )
                for _ in range(2 * size)
            ]
        ),
        "order_reviews": add_duplicates(
            [
                review(
                    make_skewed_key("o", size, hot_index=1),
                    maybe_corrupt(rng.randint(1, 5), None),
                    review_id=maybe_corrupt(make_skewed_key("r", size), "nan"),
                    review_comment_title=maybe_corrupt(
                        None, "fine", "bad", probability=0.05
                    ),
                    review_comment_message=rng.choice(EDGE_CASE_COMMENTS),
                    review_creation_date=maybe_corrupt(
                        "2023-06-01 00:00:00", *INVALID_TIMES
                    ),
                )
                for _ in range(2 * size)
            ]
        ),
        "products": [
            {
                "product_id": f"p{index}",
                "product_category_name": maybe_corrupt(
                    make_skewed_key("kind ", 12),
                    None,
                    "KIND 1",
                    "kind 1 ",
                    probability=0.08,
                ),
                "product_photos_qty": maybe_corrupt(
                    rng.randint(1, 9), None, probability=0.2
                ),
                **{
                    f"product_{name}": maybe_corrupt(rng.randrange(12**power), -1)
                    for power, name in enumerate(size_fields, 1)
                },
            }
            for index in range(size // 3)
        ],
        "sellers": [
            {"seller_id": f"s{index}", **make_address("seller")}
            for index in range(size // 6)
        ],
        "geolocation": add_duplicates(
            [
                {
                    **make_address("geolocation"),
                    "geolocation_lat": maybe_corrupt(
                        rng.uniform(-30, 0), None, math.nan, 0.0
                    ),
                    "geolocation_lng": maybe_corrupt(rng.uniform(-60, -35), None, 47.5),
                }
                for _ in range(size)
            ]
        ),
        "order_updates": add_duplicates(
            [
                update(
                    index,
                    rng.randrange(4),
                    make_random_order(make_skewed_key("o", size + 20)),
                )
                for index in range(size)
            ]
        ),
    }


def make_sparse_marketplace() -> dict[str, list[dict]]:
    """Build a dataset with one seller, one product and two orders, with no valid prices, scores or payment values."""
    return {
        "market_orders": [
            order("open", None),
            order("early", -2, "2023-08-01 00:00:00"),
        ],
        "order_items": [item("open", price=math.nan), item("early", price=None)],
        "order_reviews": [review("early", None)],
        "order_payments": [payment("open", None)],
        "products": [{"product_id": "p", "product_category_name": "toys"}],
    }
