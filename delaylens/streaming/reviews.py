"""Streaming jobs that clean reviews and alert on bad reviews of late orders."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylens.cleaning.profile import normalize_values
from delaylens.operators.frames import (
    block_filter_pushdown,
    create_literal_table,
    union_by_name,
)
from delaylens.orders.facts import DELAY, with_delay
from delaylens.session import parallel_map
from delaylens.sources import files
from delaylens.sources.schemas import BAD_SCORE, ORDERS, REVIEWS, export_schema
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import with_types
from delaylens.sources.versioned import VersionedTable
from delaylens.streaming.feeds import start_foreach_batch

# Null rates are not available for a stream, so the required columns are hardcoded.
REQUIRED_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_creation_date",
    "review_answer_timestamp",
)


class ReviewIngest:
    """Appends valid reviews to ``cleaned`` and invalid ones to ``quarantine``, exactly once.

    Each file is parsed once. Each micro-batch writes one directory per table, which is overwritten on replay.
    """

    _TABLES = {"cleaned": True, "quarantine": False}

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = output_dir

    def start(
        self, reviews: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start_foreach_batch(
                normalize_values(reviews), "append", self._store, self._folder, every
            )
        ]

    def read(self) -> DataFrame:
        """Return the union of both tables, with an ``accepted`` flag to distinguish them."""
        empty_df = normalize_values(
            create_literal_table(self._spark, [], export_schema(REVIEWS))
        )
        reader = self._spark.read.schema(empty_df.schema).option(
            "recursiveFileLookup", True
        )

        def read_or_empty(table: str) -> DataFrame:
            return (
                reader.parquet(self._path(table))
                if files.exists(self._spark, self._path(table))
                else empty_df
            )

        return union_by_name(
            read_or_empty(table).withColumn("accepted", F.lit(accepted))
            for table, accepted in self._TABLES.items()
        )

    def _store(self, reviews: DataFrame, batch_label: str) -> bool:
        parsed = materialize(reviews)
        is_valid = F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
        )

        def write_batch(table: str) -> None:
            df = parsed.filter(is_valid == self._TABLES[table])
            df.write.parquet(
                files.join_path(self._path(table), batch_label), mode="overwrite"
            )

        parallel_map(reviews.sparkSession, write_batch, self._TABLES)
        return True

    def _path(self, name: str) -> str:
        return files.join_path(self._folder, name)


class LateReviewAlerts:
    """Emits one alert per bad review of a late order, regardless of which arrives first.

    Only late orders and distinct bad reviews are kept in state. The join is salted to avoid skew: an order's
    reviews are spread over ``num_salts`` salt values (the ``lane`` column) and the order is replicated to each.
    The default scales with the square root of the core count, balancing skew against replication. Like the rest
    of the stream's state, the salt count is fixed on the first run.
    """

    _KEY = ("order_id", "review_id")

    def __init__(
        self, spark: SparkSession, output_dir: str, num_salts: int | None = None
    ):
        self._spark = spark
        self._folder = output_dir
        self._lanes = num_salts or math.ceil(
            2 * math.sqrt(spark.sparkContext.defaultParallelism)
        )
        self._table = VersionedTable(
            spark, files.join_path(output_dir, "alerts"), self._KEY
        )

    def start(
        self, orders: DataFrame, reviews: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        num_salts = self._fixed_lanes()
        late_orders = (
            block_filter_pushdown(
                with_delay(with_types(orders, ORDERS)).select("order_id", DELAY)
            )
            .filter(F.col(DELAY) > 0)
            .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
        )
        salt = F.pmod(F.hash("review_id", F.spark_partition_id()), num_salts).alias(
            "lane"
        )
        bad_reviews = reviews.filter(F.col("review_score") <= BAD_SCORE).select(
            *self._KEY, "review_score", salt
        )
        matches = bad_reviews.dropDuplicates().join(late_orders, ["order_id", "lane"])
        return [
            start_foreach_batch(
                matches, "append", self._store, self._folder, every, growing_state=True
            )
        ]

    def read(self) -> DataFrame:
        return self._table.read()

    def _fixed_lanes(self) -> int:
        path = files.join_path(self._folder, "lanes.txt")
        if not files.exists(self._spark, files.join_path(self._folder, "checkpoint")):
            files.write_text(self._spark, path, str(self._lanes))
        return int(files.read_text(self._spark, path))

    def _store(self, matches: DataFrame, batch_label: str) -> bool:
        alerts = materialize(self._lowest_scores(matches))
        if self._table.exists():
            alerts = self._lowest_scores(
                self._table.read_keys(alerts).unionByName(alerts)
            )
        return self._table.upsert(alerts, batch_label)

    def _lowest_scores(self, matches: DataFrame) -> DataFrame:
        return matches.groupBy(*self._KEY).agg(
            *(F.min(name).alias(name) for name in ("review_score", DELAY))
        )
