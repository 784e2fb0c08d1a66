"""CLI for the corpus operators. Each command reads a Parquet table and writes a new directory, so they can be chained."""

import json
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from delaylens.cli import parse_setting
from delaylens.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    sketches,
)
from delaylens.llm.token_files import TokenLayout, write_token_files
from delaylens.session import build_session
from delaylens.sources import files
from delaylens.sources.scratch import short_lived_scratch

# A command returns the DataFrame to write, or None if it writes its own output layout.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(dict(args.conf))
    # Fail fast: most operators run expensive jobs before the write would detect an existing output path.
    if files.exists(spark, args.output):
        raise SystemExit(f"delaylens.llm: {args.output} exists already")
    with short_lived_scratch(spark):
        result_df = args.command(spark.read.parquet(args.input), args)
        if result_df is not None:
            result_df.write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="delaylens.llm",
        description="Prepare a text corpus for training language models.",
    )
    parser.add_argument(
        "--conf",
        type=parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, command: Command, *extra_inputs: str
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for argument in ("input", *extra_inputs, "output"):
            subparser.add_argument(argument, metavar=argument.upper())
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_option = add_command(
        "quality", "keep the documents that are likely to be good", _quality, "labels"
    )
    add_option(
        "--url",
        help="the column of addresses; without one, source and lang stand for host and path",
    )
    add_option(
        "--threshold", type=float, default=0.5, help="the least chance of being good"
    )

    add_option = add_command(
        "exact-dedup", "keep one of each group of equal texts", _exact_dedup
    )
    add_option(
        "--verbatim", action="store_true", help="let white space tell texts apart"
    )

    add_option = add_command(
        "near-dedup", "keep one of each group that SimHash links", _near_dedup
    )
    add_option("--shingle-words", type=int, default=3, help="the words in a shingle")
    add_option(
        "--max-distance",
        type=int,
        default=2,
        help="the most bits in which linked fingerprints differ",
    )

    add_option = add_command(
        "line-dedup", "delete the later copies of repeated runs of lines", _line_dedup
    )
    add_option(
        "--min-chars",
        type=int,
        default=50,
        help="the characters from which a run goes, however rare",
    )
    add_option(
        "--min-lines", type=int, default=1, help="the lines from which a run goes"
    )
    add_option(
        "--min-documents",
        type=int,
        default=3,
        help="the documents from which a shorter run with words goes",
    )
    add_option(
        "--lone-word-share",
        type=float,
        default=0.005,
        help="the share of documents from which a single word goes",
    )

    add_option = add_command("sketch", "store each document's bottom-k sketch", _sketch)
    add_option(
        "--size", type=int, default=sketches.BottomK.size, help="the hashes in a sketch"
    )
    add_option(
        "--shingle-words",
        type=int,
        default=sketches.BottomK.shingle_words,
        help="the words in a shingle",
    )

    add_option = add_command(
        "secrets", "store where credentials lie and whether they look live", _secrets
    )
    add_option("--owner", default="source", help="the column of owners")
    add_option("--repository", default="doc_id", help="the column of repositories")

    add_option = add_command("mix", "sample documents to target weights", _mix)
    add_option(
        "--targets",
        type=json.loads,
        required=True,
        help='as in {"source": {"books": 3, "web": 7}, "lang": 0.5}',
    )
    add_option(
        "--token-share",
        type=float,
        default=mixing.Mixture.token_share,
        help="the mix's share of all tokens",
    )
    add_option(
        "--max-copies",
        type=int,
        default=mixing.Mixture.max_copies,
        help="how often a document may be taken",
    )
    add_option("--seed", type=int, default=mixing.Mixture.seed, help="of the draws")

    add_command("encode", "store each document's token ids", _encode, "tokenizer")
    add_command("decode", "store the texts of token ids", _decode, "tokenizer")

    add_option = add_command(
        "token-files",
        "write token ids in a layout for selective reads",
        _token_files,
        "tokenizer",
    )
    add_option("--end-id", type=int, help="the id to append to each document")
    add_option(
        "--metadata", nargs="+", default=[], help="the columns to store beside the ids"
    )
    add_option(
        "--encoding",
        choices=("dictionary", "delta"),
        default=TokenLayout.encoding,
        help="of the ids",
    )

    add_option = add_command("shard", "write the documents in shards", _shard)
    add_option("--shards", type=int, required=True, help="their number")
    add_option(
        "--key", default="doc_id", help="the column whose equal values share a shard"
    )
    return parser


def _quality(docs: DataFrame, args: Namespace) -> DataFrame:
    url_cols = (
        dict(zip(("host", "path"), quality.parse_host_and_path(args.url)))
        if args.url
        else {}
    )
    return quality.drop_low_quality(
        docs,
        docs.sparkSession.read.parquet(args.labels),
        threshold=args.threshold,
        **url_cols,
    )


def _exact_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs, ignore_white_space=not args.verbatim)


def _near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _line_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    return line_dedup.remove_repeated_lines(
        docs, args.min_chars, args.min_lines, args.min_documents, args.lone_word_share
    )


def _sketch(docs: DataFrame, args: Namespace) -> DataFrame:
    return sketches.sketch_documents(
        docs, sketches.BottomK(args.size, args.shingle_words)
    )


def _secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    return secret_scan.find_secrets(docs, args.owner, args.repository)


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    mixture = mixing.Mixture(args.targets, args.token_share, args.max_copies, args.seed)
    existing_cols = [
        name for name in (*mixture.targets, "n_tokens") if name in docs.columns
    ]
    rates = mixing.fit_mixture(mixing.profile_documents(docs, *existing_cols), mixture)
    derived_cols = (
        {} if "topic" in existing_cols else {"topic": mixing.derive_topic("text")}
    )
    return mixing.apply_mixture(docs, rates, mixture, **derived_cols)


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    return bpe.encode_documents(docs, args.tokenizer)


def _decode(encoded_df: DataFrame, args: Namespace) -> DataFrame:
    return bpe.decode_documents(encoded_df, args.tokenizer)


def _token_files(docs: DataFrame, args: Namespace) -> None:
    write_token_files(
        docs,
        args.output,
        args.tokenizer,
        args.end_id,
        args.metadata,
        TokenLayout(args.encoding),
    )


def _shard(docs: DataFrame, args: Namespace) -> None:
    sharding.write_shards(docs, args.output, args.shards, args.key)
