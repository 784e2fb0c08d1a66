"""Test the corpus CLI in the shared Spark session. The junk text, URLs and secret key are synthetic."""

import pytest

from delaylens.llm.cli import main
from delaylens.llm.queries import BYTE_TOKENIZER
from delaylens.llm.token_files import read_token_files
from delaylens.operators.frames import create_literal_table
from delaylens.session import parallel_map
from tests.llm.corpus import by_id, generate_prose

CLEAN = {doc_id: generate_prose(doc_id, 80 + doc_id) for doc_id in range(40)} | {
    40: generate_prose(40) + " token=Zq7x0Lm3Vb9Rt2Kd"
}
JUNK = {100 + i: generate_prose(100 + i).replace(" ", "$$$ ") for i in range(20)}
DUPLICATE = {200: CLEAN[0]}
TEXTS = CLEAN | JUNK | DUPLICATE


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_folder):
    """Return a directory with the input tables and one output subdirectory named after each command."""
    base_dir = tmp_path_factory.mktemp("commands")
    tokenizer_path = tokenizer_folder / BYTE_TOKENIZER
    rows = [
        (n, text, "s", f"https://site{n % 3}.example/a/{n}", ["even", "odd"][n % 2])
        for n, text in TEXTS.items()
    ]
    docs = create_literal_table(
        spark, rows, "doc_id long, text string, source string, url string, topic string"
    )
    docs.write.parquet(str(base_dir / "docs"))
    labels = create_literal_table(
        spark,
        [(n, int(n not in JUNK)) for n in TEXTS if n % 2 == 0],
        "doc_id long, quality int",
    )
    labels.write.parquet(str(base_dir / "labels"))
    options = {
        "quality": [base_dir / "labels", "--url=url"],
        "exact-dedup": [],
        "near-dedup": [],
        "line-dedup": ["--min-chars=1"],
        "sketch": ["--size=4"],
        "secrets": [],
        "mix": ['--targets={"topic": {"odd": 1}}', "--token-share=1"],
        "encode": [tokenizer_path],
        "token-files": [tokenizer_path, "--end-id=0"],
        "shard": ["--shards=3"],
    }

    def run_command(command: str, table: str, *args) -> None:
        main([command, *map(str, (base_dir / table, *args, base_dir / command))])

    parallel_map(
        spark, lambda command: run_command(command, "docs", *options[command]), options
    )
    run_command("decode", "encode", tokenizer_path)
    return base_dir


@pytest.fixture
def output(spark, folder):
    return lambda command: by_id(spark.read.parquet(str(folder / command)))


@pytest.mark.parametrize(
    ("command", "kept"),
    [
        ("quality", CLEAN | DUPLICATE),
        ("exact-dedup", CLEAN | JUNK),
        ("near-dedup", CLEAN | JUNK),
        ("line-dedup", TEXTS | dict.fromkeys(DUPLICATE, "")),
        ("mix", {doc_id: text for doc_id, text in TEXTS.items() if doc_id % 2}),
        ("decode", TEXTS),
        ("shard", TEXTS),
    ],
)
def test_command_writes_retained_documents(output, command, kept):
    assert {doc_id: row.text for doc_id, row in output(command).items()} == kept


def test_options_are_passed_to_operators(output):
    assert {len(row.sketch) for row in output("sketch").values()} == {4}
    assert {row.shard for row in output("shard").values()} == {0, 1, 2}


def test_secret_with_single_owner_is_reported_as_live(output):
    assert {doc_id: row.verdict for doc_id, row in output("secrets").items()} == {
        40: "live"
    }


def test_token_files_contain_encoded_ids_and_end_id(spark, folder, output):
    actual = dict(
        read_token_files(spark, str(folder / "token-files"))
        .select("doc_id", "token_ids")
        .collect()
    )
    assert actual == {
        doc_id: [*row.token_ids, 0] for doc_id, row in output("encode").items()
    }


def test_rejects_existing_output_path(folder, output):
    with pytest.raises(SystemExit, match="exists already"):
        main(["exact-dedup", str(folder / "docs"), str(folder / "docs")])
    assert output("docs").keys() == TEXTS.keys()
