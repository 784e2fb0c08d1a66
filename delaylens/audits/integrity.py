"""Referential integrity and duplicate row checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.missing import nan_to_null
from delaylens.functions.names import quoted
from delaylens.operators.frames import union_by_name
from delaylens.sources.schemas import (
    ARCHIVE_TABLES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from delaylens.sources.tables import read_raw_tables

# Maps each key column to its parent table and the child tables that reference it.
FOREIGN_KEYS = {
    "customer_id": (CUSTOMERS, [ORDERS]),
    "order_id": (ORDERS, [ITEMS, PAYMENTS, REVIEWS]),
    "product_id": (PRODUCTS, [ITEMS]),
    "seller_id": (SELLERS, [ITEMS]),
}


def audit_foreign_keys(
    key: str, parent: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Return referential integrity counts for ``key``, one row per child table.

    The tables are unioned and aggregated by key, which takes a single shuffle and avoids join skew from hot keys.
    """
    tables = [parent, *children.values()]
    key_counts = (
        union_by_name(
            df.selectExpr(key, f"{index} AS side") for index, df in enumerate(tables)
        )
        .groupBy(key)
        .agg(
            *(
                F.expr(f"count_if(side = {index}) AS rows_{index}")
                for index in range(len(tables))
            )
        )
    )

    def build_child_stats(index: int, child: str) -> Column:
        count_col = f"rows_{index}"
        is_orphan = f"{key} IS NOT NULL AND rows_0 = 0"
        return F.expr(f"""struct(
                '{child}.{key}' AS link,
                coalesce(sum({count_col}), 0) AS child_rows,
                coalesce(sum({count_col}) FILTER (WHERE {key} IS NULL), 0) AS null_rows,
                coalesce(sum({count_col}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows,
                count_if({count_col} > 0 AND {is_orphan}) AS orphan_keys,
                coalesce(sum(rows_0) FILTER (WHERE {count_col} = 0 OR {key} IS NULL), 0) AS unused_parents
            )""")

    child_stats = F.array(
        *(
            build_child_stats(index, child)
            for index, child in enumerate(children, start=1)
        )
    )
    return key_counts.agg(child_stats.alias("links")).select(F.inline("links"))


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return a one-row summary of exact duplicate rows. Nulls compare equal, and NaN is treated as null."""
    row_counts = (
        nan_to_null(df)
        .groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    return row_counts.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "count(*) AS distinct_rows",
        "coalesce(sum(_copies - 1), 0) AS surplus_rows",
        "coalesce(max(_copies), 0) AS max_copies",
    )


def orphan_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count unmatched keys per foreign key relationship. Joins silently drop these rows or pad them with nulls."""
    tables = read_raw_tables(
        spark, folder, ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS, PRODUCTS, SELLERS
    )
    return union_by_name(
        audit_foreign_keys(
            key, tables[parent], {child: tables[child] for child in children}
        )
        for key, (parent, children) in FOREIGN_KEYS.items()
    )


def repeated_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicate rows per table. Cleaning keeps these rows, so they cause fan-out in joins."""
    tables = read_raw_tables(spark, folder, *ARCHIVE_TABLES)
    return union_by_name(
        count_duplicate_rows(df).selectExpr(f"'{name}' AS dataset", "*")
        for name, df in tables.items()
    )
