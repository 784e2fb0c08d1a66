"""Compare the outputs of two analysis runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.cleaning.tables import cleaned_rows
from delaylens.functions.ids import packed
from delaylens.functions.measures import to_cents
from delaylens.operators.frames import union_by_name
from delaylens.orders.tallies import compute_seller_item_totals
from delaylens.plans import stages
from delaylens.session import parallel_map, run_concurrently
from delaylens.sources import files
from delaylens.sources.schemas import ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS
from delaylens.sources.scratch import scratch_path
from delaylens.sources.tables import (
    PARQUET,
    read_raw_tables,
    read_stored,
    require_columns,
    with_types,
    write_table,
)

CHANGES = "run_changes"

# Entity type -> (table, ID column, label column).
_ENTITIES = {
    "seller": (stages.SELLER_TABLE, "seller_id", "seller_risk"),
    "product": (stages.PRODUCT_TABLE, "product_id", "product_segment"),
}


def compare_runs(
    spark: SparkSession,
    before_folder: str,
    after_folder: str,
    output_folder: str,
    table_format: str = PARQUET,
) -> DataFrame:
    """Write the sellers and products that differ between two analytics folders to ``run_changes`` and return them.

    ``change`` is the first match among "added", "removed", "reclassified" (different risk level or segment) and
    "revenue_changed" (by at least one cent). Neither input is modified.
    """

    def diff_entity(entity: str) -> DataFrame:
        table, id_column, label_column = _ENTITIES[entity]
        before, after = (
            read_stored(spark, folder, table, table_format).select(
                F.col(id_column).alias("entity_id"),
                F.lit(True).alias(f"in_{run}"),
                F.col(label_column).alias(f"label_{run}"),
                (to_cents("total_revenue") / 100).alias(f"revenue_{run}"),
            )
            for run, folder in (("before", before_folder), ("after", after_folder))
        )
        change_expr = """CASE
            WHEN in_before IS NULL THEN 'added'
            WHEN in_after IS NULL THEN 'removed'
            WHEN NOT label_before <=> label_after THEN 'reclassified'
            WHEN NOT revenue_before <=> revenue_after THEN 'revenue_changed'
        END AS change"""
        value_columns = "label_before", "label_after", "revenue_before", "revenue_after"
        joined = before.join(after, "entity_id", "full")
        return joined.selectExpr(
            f"'{entity}' AS entity", "entity_id", change_expr, *value_columns
        )

    return write_table(
        union_by_name(map(diff_entity, _ENTITIES)).filter("change IS NOT NULL"),
        output_folder,
        CHANGES,
    )


def compare_analysis_runs(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return the sellers and products whose risk level, segment or revenue changes when the tables are cleaned.

    The output tables of the two runs are written under ``before`` and ``after``.
    """
    output_folder = output_folder or scratch_path(spark, "comparison")
    raw_tables = read_raw_tables(
        spark, folder, ORDERS, ITEMS, REVIEWS, PAYMENTS, PRODUCTS
    )

    def run_analysis(run: str) -> str:
        def prepare_table(name: str) -> DataFrame:
            return packed(
                with_types(
                    (
                        cleaned_rows(raw_tables[name])
                        if run == "after"
                        else raw_tables[name]
                    ),
                    name,
                )
            )

        orders, items, reviews, payments, products = parallel_map(
            spark, prepare_table, raw_tables
        )
        require_columns(items, ITEMS, ["order_id", "seller_id"])
        require_columns(reviews, REVIEWS, ["order_id", "review_score"])
        require_columns(payments, PAYMENTS, ["order_id", "payment_value"])
        run_folder = files.join_path(output_folder, run)
        run_concurrently(
            spark,
            lambda: stages.write_seller_tables(
                compute_seller_item_totals(orders, items, reviews, payments), run_folder
            ),
            lambda: stages.write_product_tables(
                items, reviews, run_folder, catalogue=products
            ),
        )
        return run_folder

    return compare_runs(
        spark, *parallel_map(spark, run_analysis, ["before", "after"]), output_folder
    )
