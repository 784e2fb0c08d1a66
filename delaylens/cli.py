"""The command line: one command per job. Folders may be on any file system that Spark can reach."""

import argparse
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from delaylens.catalog import REPORTS, REPORTS_BY_TOPIC
from delaylens.charts.datasets import summarize_charts
from delaylens.cleaning.archive import clean_archive, clean_file
from delaylens.cleaning.rules import HIGH_THRESHOLD, LOW_THRESHOLD
from delaylens.orders.history import orders_as_of
from delaylens.plans import stages
from delaylens.plans.comparison import compare_runs
from delaylens.plans.full_run import AnalysisRun
from delaylens.plans.order_merge import CurrentOrderFacts
from delaylens.plans.seller_refresh import CurrentSellers
from delaylens.session import build_session
from delaylens.sources.csv_records import BrokenCsvError
from delaylens.sources.schemas import ITEMS, ORDER_UPDATES, ORDERS, PAYMENTS, REVIEWS
from delaylens.sources.tables import (
    PARQUET,
    TABLE_FORMATS,
    MissingColumnError,
    export_as_csv,
    read_tables,
    write_table,
)
from delaylens.streaming.feeds import FEED_FORMATS
from delaylens.streaming.jobs import STREAMS, run_stream

Command = Callable[[SparkSession, Namespace], object]

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("delaylens").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        result = args.command(build_session(dict(args.conf)), args)
    except (BrokenCsvError, FileNotFoundError, MissingColumnError) as error:
        raise SystemExit(f"delaylens: {error}") from error
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif result:
        print(json.dumps(result, indent=2, default=str))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="delaylens",
        description="Delivery-delay analytics for marketplace order data.",
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log every check and every decision of the cleaner",
    )
    parser.add_argument(
        "--conf",
        type=parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str,
        summary: str,
        command: Command,
        /,
        *arguments: str,
        **choices: Sequence[str],
    ) -> ArgumentParser:
        options = commands.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for argument in arguments:
            options.add_argument(
                argument, metavar=argument.upper(), choices=choices.get(argument)
            )
        options.set_defaults(command=command)
        return options

    run = add(
        "run",
        "run everything from CSV exports to chart data",
        _run,
        "archive",
        "output",
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    clean = add(
        "clean", "clean every CSV dataset in a folder", _clean, "archive", "cleaned"
    )
    clean_one = add(
        "clean-file", "clean one CSV file of any size", _clean_file, "file", "cleaned"
    )
    for options in (clean, clean_one):
        options.add_argument(
            "--order-by",
            help="the column that says which values are first, in place of file order",
        )
        options.add_argument(
            "--typed", help="also store the cleaned rows as Parquet in this folder"
        )
    for options in (run, clean, clean_one):
        options.add_argument(
            "--high",
            type=float,
            default=HIGH_THRESHOLD,
            help="missing share that drops a column",
        )
        options.add_argument(
            "--low",
            type=float,
            default=LOW_THRESHOLD,
            help="missing share below which rows go",
        )
        options.add_argument(
            "--guess-times",
            action="store_true",
            help="take time notations from the first values",
        )

    for options in (
        run,
        add(
            "facts",
            "store the order and item fact tables",
            _facts,
            "cleaned",
            "analytics",
        ),
        add(
            "delays",
            "store the detail rows and the delay tables",
            _delays,
            "cleaned",
            "analytics",
        ),
        add("sellers", "store the seller tables", _sellers, "analytics"),
        add(
            "products",
            "store the product and category tables",
            _products,
            "cleaned",
            "analytics",
        ),
        add(
            "charts",
            "store the data of all fifteen charts",
            _charts,
            "analytics",
            "results",
        ),
        add(
            "compare",
            "store what changed between two analytics folders",
            _compare,
            "before",
            "after",
            "output",
        ),
    ):
        options.add_argument(
            "--format",
            choices=TABLE_FORMATS,
            default=PARQUET,
            help="of the analysis tables",
        )

    add(
        "orders-as-of",
        "store the orders as they stood at a time",
        _as_of,
        "history",
        "time",
        "output",
    )
    add("export", "copy stored tables or chart data to CSV", _export, "stored", "csv")
    add(
        "merge-orders",
        "merge a batch of the change feed into the order facts",
        _merge,
        "tables",
        "batch",
        "facts",
    )
    add(
        "refresh-sellers",
        "add a named load of new orders to the seller table",
        _refresh,
        "load",
        "tables",
        "sellers",
    )

    report = add(
        "report",
        "run one report on a folder of tables",
        _report,
        "name",
        "tables",
        name=REPORTS,
    )
    report.add_argument(
        "--output",
        help="store the whole result in this folder; only its first rows are shown",
    )
    report.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        help="a parameter, as NAME=VALUE",
    )
    report.epilog = "\n\n".join(
        _format_help_section(topic, {it.__name__: it for it in REPORTS_BY_TOPIC[topic]})
        for topic in REPORTS_BY_TOPIC
    )

    stream = add(
        "stream",
        "keep a table current as files land",
        _stream,
        "name",
        "landing",
        "output",
        name=STREAMS,
    )
    stream.add_argument(
        "--tables",
        help="the folder of the tables at rest, for streams that look rows up",
    )
    stream.add_argument(
        "--every", help='an interval such as "1 minute"; without one, catch up and stop'
    )
    stream.add_argument(
        "--format",
        choices=FEED_FORMATS,
        default="parquet",
        help="the format of the files that land",
    )
    stream.epilog = _format_help_section(
        "Streams", {name: stream.job for name, stream in STREAMS.items()}
    )
    return parser


def parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _parameter(text: str) -> tuple[str, object]:
    """Numbers and lists are read as JSON, and anything else as text."""
    name, value = parse_setting(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _format_help_section(title: str, entries: dict[str, object]) -> str:
    return "\n".join(
        [
            f"{title}:",
            *(
                f"  {name:33}{entry.__doc__.splitlines()[0]}"
                for name, entry in entries.items()
            ),
        ]
    )


def _run(spark: SparkSession, args: Namespace) -> dict:
    folders = args.archive, args.output
    analysis = AnalysisRun(
        spark, *folders, args.high, args.low, args.guess_times, table_format=args.format
    )
    return analysis.run(args.resume)


def _cleaning_options(args: Namespace) -> dict:
    names = "high", "low", "guess_times", "order_by"
    return {name: getattr(args, name) for name in names} | {"typed_folder": args.typed}


def _clean_file(spark: SparkSession, args: Namespace) -> dict:
    return asdict(clean_file(spark, args.file, args.cleaned, **_cleaning_options(args)))


def _clean(spark: SparkSession, args: Namespace) -> None:
    report = clean_archive(spark, args.archive, args.cleaned, **_cleaning_options(args))
    report.summary().show(len(report.cleaned), truncate=False)
    if report.failed:
        raise SystemExit(f"not cleaned: {', '.join(report.failed)}")


def _facts(spark: SparkSession, args: Namespace) -> stages.Checks:
    return stages.build_facts(spark, args.cleaned, args.analytics, args.format)


def _delays(spark: SparkSession, args: Namespace) -> stages.Checks:
    return stages.measure_delay_impact(spark, args.cleaned, args.analytics, args.format)


def _sellers(spark: SparkSession, args: Namespace) -> stages.Checks:
    return stages.score_sellers(spark, args.analytics, args.format)


def _products(spark: SparkSession, args: Namespace) -> stages.Checks:
    return stages.analyse_products(spark, args.cleaned, args.analytics, args.format)


def _charts(spark: SparkSession, args: Namespace) -> DataFrame:
    return summarize_charts(
        stages.write_chart_data(spark, args.analytics, args.results, args.format)
    )


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    return compare_runs(spark, args.before, args.after, args.output, args.format)


def _as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    return write_table(
        orders_as_of(spark, args.history, args.time), args.output, ORDERS
    )


def _export(spark: SparkSession, args: Namespace) -> list[str]:
    return export_as_csv(spark, args.stored, args.csv)


def _merge(spark: SparkSession, args: Namespace) -> dict:
    orders, items = read_tables(spark, args.tables, ORDERS, ITEMS)
    facts = CurrentOrderFacts(spark, args.facts)
    facts.initialize(orders, items)
    return {
        "changed_orders": facts.merge(
            *read_tables(spark, args.batch, ORDER_UPDATES), items
        )
    }


def _refresh(spark: SparkSession, args: Namespace) -> dict:
    tables = read_tables(spark, args.tables, ORDERS, ITEMS, REVIEWS, PAYMENTS)
    return {"added": CurrentSellers(spark, args.sellers).add_load(args.load, *tables)}


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    result = REPORTS[args.name](spark, args.tables, **dict(args.set))
    return write_table(result, args.output, args.name) if args.output else result


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return run_stream(
        spark,
        args.name,
        args.landing,
        args.output,
        args.tables,
        args.every,
        args.format,
    )
