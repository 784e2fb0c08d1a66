"""The end-to-end analysis pipeline, from a folder of CSV exports to chart data."""

import hashlib
import json
import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.charts.datasets import CHARTS
from delaylens.cleaning.archive import clean_archive
from delaylens.cleaning.rules import HIGH_THRESHOLD, LOW_THRESHOLD
from delaylens.functions.measures import total
from delaylens.operators.frames import union_by_name
from delaylens.plans import stages
from delaylens.session import parallel_map, run_concurrently
from delaylens.sources import files
from delaylens.sources.csv_files import dataset_parts, find_datasets, run_compression
from delaylens.sources.csv_records import BrokenCsvError
from delaylens.sources.schemas import (
    ARCHIVE_TABLES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from delaylens.sources.scratch import short_lived_scratch
from delaylens.sources.tables import (
    PARQUET,
    MissingColumnError,
    cleaned_path,
    dataset_name,
    is_stored,
    read_stored,
)

log = logging.getLogger(__name__)

ANALYSED_TABLES = (ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS, PRODUCTS)

# Stage -> upstream stages whose output it reads.
_STAGE_DEPENDENCIES = {
    "cleaning": set(),
    "facts": {"cleaning"},
    "delays": {"facts"},
    "sellers": {"delays"},
    "products": {"facts"},
    "charts": {"delays", "sellers", "products"},
}

# The column summed as each analysis table's control total, used to compare runs.
CONTROL_COLUMNS = {
    stages.ORDER_FACTS: "price",
    stages.ORDER_PRODUCTS: "price",
    stages.DETAIL: "payment_value",
    stages.DELAY_IMPACT: "total_revenue",
    stages.DELAY_BUCKET_TABLE: "total_revenue",
    stages.SELLER_TABLE: "total_revenue",
    stages.RISK_LEVEL_TABLE: "avg_revenue",
    stages.PRODUCT_TABLE: "total_revenue",
    stages.CATEGORY_TABLE: "total_category_revenue",
}


@dataclass(frozen=True)
class Stage:
    """``is_stored`` tells, given the checks of an earlier run, whether all the stage's output is still there."""

    work: Callable[[], stages.Checks]
    is_stored: Callable[[stages.Checks], bool]


@dataclass(frozen=True)
class AnalysisRun:
    """A pipeline run that writes ``cleaned``, ``analytics`` and ``charts`` under the output folder.

    Downstream stages read the cleaned datasets from a Parquet copy in ``typed``, so no CSV is parsed after cleaning.
    Each completed stage is recorded, with its checks, in ``progress.json`` in the output folder.
    """

    spark: SparkSession
    archive_folder: str
    output_folder: str
    high: float = HIGH_THRESHOLD
    low: float = LOW_THRESHOLD
    guess_times: bool = False
    retries: int = 3
    table_format: str = PARQUET

    @property
    def cleaned_folder(self) -> str:
        return files.join_path(self.output_folder, "cleaned")

    @property
    def typed_folder(self) -> str:
        return files.join_path(self.output_folder, "typed")

    @property
    def analytics_folder(self) -> str:
        return files.join_path(self.output_folder, "analytics")

    @property
    def charts_folder(self) -> str:
        return files.join_path(self.output_folder, "charts")

    def run(self, resume: bool = False) -> dict[str, stages.Checks]:
        """Run all stages, overwriting existing output, and return each stage's checks.

        With ``resume``, a stage is skipped if a previous run completed it with the same archive and settings,
        all of its output still exists, and its upstream stages are also skipped.
        """
        plan = self.plan()
        fingerprint = self._fingerprint()
        previous_checks = self._finished_earlier(fingerprint) if resume else {}
        completed, lock = {}, threading.Lock()
        for name, upstream in _STAGE_DEPENDENCIES.items():
            if (
                name in previous_checks
                and upstream <= completed.keys()
                and plan[name].is_stored(previous_checks[name])
            ):
                completed[name] = previous_checks[name]
        # Invalidate the remaining stages now, so their old output counts as stale even if this run is interrupted.
        self._record(fingerprint, completed)

        def run_stages(*names: str) -> None:
            for name in names:
                if name not in completed:
                    with short_lived_scratch(self.spark):
                        checks = self._attempt(name, plan[name])
                    with lock:
                        completed[name] = checks
                        self._record(fingerprint, completed)

        run_stages("cleaning", "facts")
        run_concurrently(
            self.spark,
            partial(run_stages, "delays", "sellers"),
            partial(run_stages, "products"),
        )
        run_stages("charts")
        return {name: completed[name] for name in plan}

    def plan(self) -> dict[str, Stage]:
        typed_folder = self.typed_folder
        analytics_folder = self.analytics_folder
        table_format = self.table_format

        def make_output_check(
            folder: str, tables: tuple[str, ...]
        ) -> Callable[[stages.Checks], bool]:
            return lambda _: all(
                is_stored(self.spark, folder, table, table_format) for table in tables
            )

        def make_analysis_stage(
            name: str, stage_fn: Callable[..., stages.Checks], *folders: str
        ) -> Stage:
            outputs_exist = make_output_check(
                analytics_folder, stages.TABLES_OF_STAGE[name]
            )
            return Stage(
                partial(stage_fn, self.spark, *folders, table_format), outputs_exist
            )

        return {
            "cleaning": Stage(self._clean, self._is_cleaned),
            "facts": make_analysis_stage(
                "facts", stages.build_facts, typed_folder, analytics_folder
            ),
            "delays": make_analysis_stage(
                "delays", stages.measure_delay_impact, typed_folder, analytics_folder
            ),
            "sellers": make_analysis_stage(
                "sellers", stages.score_sellers, analytics_folder
            ),
            "products": make_analysis_stage(
                "products", stages.analyse_products, typed_folder, analytics_folder
            ),
            "charts": Stage(self._chart, make_output_check(self.charts_folder, CHARTS)),
        }

    def table(self, name: str) -> DataFrame:
        return read_stored(self.spark, self.analytics_folder, name, self.table_format)

    def control_totals(self) -> DataFrame:
        """Return the row count and control total of each stored analysis table."""

        def summarise_table(name: str) -> DataFrame:
            aggregates = F.count("*").alias("row_count"), total(
                CONTROL_COLUMNS[name]
            ).alias("control_total")
            return self.table(name).select(F.lit(name).alias("table_name"), *aggregates)

        return union_by_name(parallel_map(self.spark, summarise_table, CONTROL_COLUMNS))

    def _clean(self) -> stages.Checks:
        options = {
            name: getattr(self, name)
            for name in ("high", "low", "guess_times", "typed_folder")
        }
        options["compression"] = run_compression(self.spark)
        report = clean_archive(
            self.spark, self.archive_folder, self.cleaned_folder, **options
        )
        failed = [
            name for name in self._datasets(ARCHIVE_TABLES) if name in report.failed
        ]
        missing = [
            name
            for name in self._datasets(ANALYSED_TABLES)
            if name not in {*report.cleaned, *failed}
        ]
        if failed or missing:
            reasons = "; ".join(
                f"{name}: {report.failed.get(name, 'not in the archive')}"
                for name in failed + missing
            )
            raise BrokenCsvError(
                f"the run needs datasets that were not cleaned ({reasons})"
            )
        summary = {row.dataset: row.asDict() for row in report.summary().collect()}
        return summary | {
            name: {"error": error} for name, error in report.failed.items()
        }

    def _is_cleaned(self, checks: stages.Checks) -> bool:
        return all(
            files.is_complete(self.spark, cleaned_path(self.cleaned_folder, name))
            and not files.is_stale(self.spark, cleaned_path(self.cleaned_folder, name))
            and is_stored(self.spark, self.typed_folder, name)
            for name, result in checks.items()
            if "error" not in result
        )

    def _chart(self) -> stages.Checks:
        stages.write_chart_data(
            self.spark, self.analytics_folder, self.charts_folder, self.table_format
        )
        return {}

    def _datasets(self, tables: tuple[str, ...]) -> list[str]:
        return [dataset_name(self.spark, table) for table in tables]

    def _attempt(self, name: str, stage: Stage) -> stages.Checks:
        """Run a stage with retries. Malformed CSV and missing column errors are deterministic and are not retried."""
        log.info("stage %s starts", name)
        for retries_left in range(self.retries, 0, -1):
            try:
                return stage.work()
            except (BrokenCsvError, MissingColumnError):
                raise
            except Exception as error:
                log.warning(
                    "stage %s failed and has %d retries left: %s",
                    name,
                    retries_left,
                    error,
                )
        return stage.work()

    def _fingerprint(self) -> str:
        datasets = find_datasets(self.spark, self.archive_folder).values()
        parts = [part for path in datasets for part in dataset_parts(self.spark, path)]
        inputs = [
            self.high,
            self.low,
            self.guess_times,
            self.table_format,
            self._datasets(ARCHIVE_TABLES),
            parts,
        ]
        return hashlib.sha256(json.dumps(inputs).encode()).hexdigest()

    def _finished_earlier(self, fingerprint: str) -> dict[str, stages.Checks]:
        if not files.exists(self.spark, self._progress_path()):
            return {}
        try:
            progress = json.loads(files.read_text(self.spark, self._progress_path()))
        except json.JSONDecodeError:
            log.warning("%s was cut short; starting afresh", self._progress_path())
            return {}
        return progress["stages"] if progress["fingerprint"] == fingerprint else {}

    def _record(self, fingerprint: str, completed: dict[str, stages.Checks]) -> None:
        progress = {"fingerprint": fingerprint, "stages": completed}
        files.write_text(
            self.spark, self._progress_path(), json.dumps(progress, indent=2)
        )

    def _progress_path(self) -> str:
        return files.join_path(self.output_folder, "progress.json")
