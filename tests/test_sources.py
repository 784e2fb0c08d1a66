"""Tests for reading and writing tables. All malformed files here are synthetic."""

import csv
import gzip
import random
from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from delaylens.operators.frames import create_literal_table
from delaylens.session import parallel_map
from delaylens.sources.csv_files import (
    PLACE,
    find_datasets,
    read_csv,
    read_csv_with_metadata,
    read_csv_text,
    write_csv,
)
from delaylens.sources.csv_records import BrokenCsvError
from delaylens.sources.schemas import ORDERS, PURCHASED, REVIEWS
from delaylens.sources.scratch import materialize, short_lived_scratch
from delaylens.sources.tables import (
    DATASET_NAME_SETTING,
    export_as_csv,
    read_stored,
    read_tables,
    write_table,
)
from delaylens.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.marketplace import EDGE_CASE_COMMENTS


def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path):
    texts = [text for text in EDGE_CASE_COMMENTS if text not in ("", "NA")]
    write_csv(
        create_literal_table(spark, enumerate(texts), "id int, text string"),
        str(tmp_path / "new" / "texts.csv"),
    )
    df = read_csv(spark, str(tmp_path / "new" / "texts.csv"), "id int, text string")
    assert_same_rows(df.collect(), enumerate(texts))
    assert df.count() == len(texts)


def test_single_column_csv_round_trip_preserves_null_rows(spark, tmp_path):
    write_csv(
        create_literal_table(spark, [("a",), (None,)], "text string"),
        str(tmp_path / "lone.csv"),
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "lone.csv"), "text string").collect(),
        [("a",), (None,)],
    )


def test_read_csv_raises_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(BrokenCsvError, match="header"):
        read_csv(spark, str(tmp_path / "swapped.csv"), "a int, b int")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_read_csv_raises_on_row_with_extra_fields(spark, tmp_path, line_end):
    (tmp_path / "ragged.csv").write_text("a,b\n1,2\n3,4,5\n", newline=line_end)
    with pytest.raises(Exception, match="more fields"):
        read_csv(spark, str(tmp_path / "ragged.csv"), "a int, b int").collect()


class TestLargeFiles:
    @pytest.fixture
    def splitting(self, spark):
        """Return a session that splits files of only a few kilobytes into multiple partitions."""
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "500")
        return session

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
    def test_parses_records_across_block_boundaries(
        self, splitting, tmp_path, line_end
    ):
        rng = random.Random(0)
        texts = ("".join(rng.choices('"",,\n\n\rab\x00￿', k=6)) for _ in range(600))
        rows = [(str(index), next(texts), next(texts)) for index in range(300)]
        rows[100:100] = [
            ("longer than a block", "line\n" * 400, "end"),
            ("id", "a", "b"),
        ]
        with open(tmp_path / "large.csv", "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("id", "a", "b"), *rows[:200]]
            )
            file.write(f'stray,5" disk,x{line_end}{line_end}')
            csv.writer(file, lineterminator=line_end).writerows(rows[200:])
        df = (
            read_csv_with_metadata(splitting, str(tmp_path / "large.csv"))
            .orderBy(PLACE)
            .drop(PLACE)
        )
        assert df.collect() == [
            (*row, False)
            for row in [*rows[:200], ("stray", '5" disk', "x"), *rows[200:]]
        ]

    def test_splits_single_line_records_without_shuffle(self, splitting, tmp_path):
        (tmp_path / "large.csv").write_text(
            "id,note\n" + '1,"a, b"\n' * 500 + "2\n3,too,long\n"
        )
        df = read_csv_with_metadata(splitting, str(tmp_path / "large.csv")).drop(PLACE)
        assert df.inputFiles() == [(tmp_path / "large.csv").as_uri()]
        assert df.select(F.spark_partition_id()).distinct().count() > 5
        assert Counter(df.collect()) == {
            ("1", "a, b", False): 500,
            ("2", None, False): 1,
            ("3", "too", True): 1,
        }

    def test_reads_cr_only_line_endings(self, splitting, tmp_path):
        (tmp_path / "large.csv").write_bytes(b"id,note\r" + b"1,text\r" * 200)
        assert (
            read_csv_text(splitting, str(tmp_path / "large.csv")).collect()
            == [("1", "text")] * 200
        )

    def test_raises_on_unterminated_quote(self, splitting, tmp_path):
        (tmp_path / "large.csv").write_text('id,note\n1,"open\n' + "2,text\n" * 200)
        with pytest.raises(BrokenCsvError, match="inside a quoted field"):
            read_csv_text(splitting, str(tmp_path / "large.csv"))

    def test_raises_on_mismatched_part_file_headers(self, splitting, tmp_path):
        (tmp_path / "1.csv").write_text("a,b\n" + "1,2\n" * 500)
        (tmp_path / "2.csv").write_text("b,a\n2,1\n")
        with pytest.raises(BrokenCsvError, match="same header"):
            read_csv_text(splitting, str(tmp_path))


LONG_NAME = "n" * 20_000
# Maps each case to (part file contents, expected second-column values or error message).
MALFORMED_DATASETS = {
    "cut off": (['id,note\n1,x\n2,"cut off'], "ends inside a quoted field"),
    "cut off in the header": (['id,"note\n1,x\n'], "ends inside a quoted field"),
    "first part cut off": (
        ['id,note\n1,"cut\n', 'id,note\n2,off"\n'],
        "ends inside a quoted field",
    ),
    "only blank lines": (["\n \r\n"], "no header line"),
    "part without a header": (["id,note\nid,note\n", "1,x\n"], "same header"),
    "text after quotes": (
        ['id,note\n1,"Best" product\n2,"a 5" disk"\n'],
        ['"Best" product', '"a 5" disk"'],
    ),
    "mixed line ends": (["id,note\n1,x\r\n2,y\n"], ["x", "y"]),
    "parts with other line ends": (
        ["id,note\n1,x\n", 'id,note\r\n2,"a\r\nb"\r\n'],
        ["x", "a\r\nb"],
    ),
    "quoted header": (["id,note\n1,x\n", '\n"id","note"\n2,y\n'], ["x", "y"]),
    "header of two lines": (['id,"a\nb"\n1,x\n', 'id,"a\nb"\n2,y\n'], ["x", "y"]),
    "long header": ([f'id,{LONG_NAME}\r\n1,"a\r\nb"\r\n'], ["a\r\nb"]),
    "text like records": (
        ['id,note\n1,"\nid,note\n2,""x\n\n"\n3,"\x7f2"\n'],
        ['\nid,note\n2,"x\n\n', "\x7f2"],
    ),
}


@pytest.fixture(scope="module", params=[None, 7], ids=["whole files", "tiny blocks"])
def doubtful_outcomes(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("doubtful")

    def run_case(name: str):
        session = spark.newSession()
        parts = MALFORMED_DATASETS[name][0]
        if request.param:
            session.conf.set(
                "spark.sql.files.maxPartitionBytes",
                max(request.param, len(parts[0]) // 4),
            )
        (base_dir / name).mkdir()
        for index, text in enumerate(parts):
            (base_dir / name / f"{index}.csv").write_bytes(text.encode())
        try:
            rows = read_csv_with_metadata(session, str(base_dir / name)).collect()
            return [row[1] for row in sorted(rows, key=lambda row: row[PLACE])]
        except BrokenCsvError as error:
            return str(error)

    return dict(
        zip(MALFORMED_DATASETS, parallel_map(spark, run_case, MALFORMED_DATASETS))
    )


@pytest.mark.parametrize("name", MALFORMED_DATASETS)
def test_partition_size_does_not_affect_rows_or_errors(doubtful_outcomes, name):
    expected = MALFORMED_DATASETS[name][1]
    actual = doubtful_outcomes[name]
    assert expected in actual if isinstance(expected, str) else actual == expected


def test_reads_gzip_parts_with_unnamed_and_duplicate_columns(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b",a,A,b\n1,2,3,4\n"))
    assert read_csv_text(spark, str(tmp_path)).first().asDict() == {
        "_c0": "1",
        "a1": "2",
        "A2": "3",
        "b": "4",
    }


def test_reads_spreadsheet_csv_exports(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(
        '﻿id,note\r\n1,"two\r\nlines"\r\n\r\n2\r\n3,5" disk'.encode()
    )
    df = read_csv_text(spark, str(tmp_path / "sheet.csv"))
    assert df.columns == ["id", "note"]
    assert_same_rows(
        df.collect(), [("1", "two\r\nlines"), ("2", None), ("3", '5" disk')]
    )


def test_find_datasets_lists_csv_files_and_part_directories(spark, tmp_path):
    (tmp_path / "parts.csv").mkdir()
    for name in ("single.csv", "notes.txt", "_hidden.csv"):
        (tmp_path / name).touch()
    assert list(find_datasets(spark, str(tmp_path))) == ["parts", "single"]


@pytest.mark.parametrize("folder", [".", "absent"])
def test_find_datasets_raises_on_empty_or_missing_directory(spark, tmp_path, folder):
    with pytest.raises(FileNotFoundError):
        find_datasets(spark, str(tmp_path / folder))


def test_read_tables_uses_configured_csv_dataset_name(spark, tmp_path):
    header = "order_id,review_score,review_creation_date"
    (tmp_path / "ratings.csv").write_text(
        f"{header}\n007,5.0,2023-01-01 00:00:00\nb,NA,x\n"
    )
    session = spark.newSession()
    session.conf.set(DATASET_NAME_SETTING + REVIEWS, "ratings")
    (reviews,) = read_tables(session, str(tmp_path), REVIEWS)
    assert_same_rows(
        reviews.collect(), [("007", 5, datetime(2023, 1, 1)), ("b", None, None)]
    )


def test_read_tables_prefers_cleaned_over_raw(spark, tmp_path):
    for name, order_id in ((ORDERS, "raw"), (f"{ORDERS}_cleaned", "cleaned")):
        (tmp_path / f"{name}.csv").write_text(
            f"order_id,{PURCHASED}\n{order_id},2023-01-01 00:00:00\n"
        )
    assert read_tables(spark, str(tmp_path), ORDERS)[0].first().order_id == "cleaned"


def test_reads_tables_from_catalog(spark):
    session = spark.newSession()
    orders = create_literal_table(
        session, [("o", "2023-01-01 00:00:00")], f"order_id string, {PURCHASED} string"
    )
    orders.createOrReplaceTempView(ORDERS)
    orders.createOrReplaceGlobalTempView(ORDERS)
    for source in ("catalog:", "catalog:global_temp"):
        assert read_tables(session, source, ORDERS)[0].collect() == [
            ("o", datetime(2023, 1, 1))
        ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=ORDERS):
        read_tables(spark, str(tmp_path), ORDERS)


def test_read_stored_raises_on_missing_success_marker(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    (tmp_path / "numbers.parquet" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="never written to its end"):
        read_stored(spark, str(tmp_path), "numbers")


def test_stored_tables_are_exported_as_csv(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "stored"), "numbers")
    assert export_as_csv(spark, str(tmp_path / "stored"), str(tmp_path / "csv")) == [
        "numbers"
    ]
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv" / "numbers.csv"), "id bigint").collect(),
        [(0,), (1,), (2,)],
    )


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    retained_df = materialize(spark.range(5))
    with short_lived_scratch(spark):
        temp_file = Path(urlparse(materialize(spark.range(5)).inputFiles()[0]).path)
        assert temp_file.exists()
    assert (
        not temp_file.exists()
        and retained_df.count() == materialize(retained_df).count() == 5
    )


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path), ["key"])

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: create_literal_table(
            spark, pairs, "key int, value string"
        )

    def test_upsert_replaces_all_rows_with_matching_keys(self, table, rows):
        table.upsert(rows((1, "a"), (1, "b"), (2, "c")), "first")
        table.upsert(rows((1, "d"), (3, "e"), (3, "e")), "second")
        assert_same_rows(
            table.read().collect(), [(1, "d"), (2, "c"), (3, "e"), (3, "e")]
        )

    def test_upsert_is_idempotent_per_label(self, table, rows):
        for label, value in (("first", "old"), ("second", "new"), ("first", "old")):
            table.upsert(rows((1, value)), label)
        assert table.read().collect() == [(1, "new")]

    def test_failed_write_leaves_table_unchanged(self, table, rows):
        table.upsert(rows((1, "old")), "first")
        with pytest.raises(Exception, match="stopped"):
            table.upsert(
                rows((1, "new")).selectExpr(
                    "key", "string(raise_error('stopped')) AS value"
                ),
                "second",
            )
        assert table.read().collect() == [(1, "old")]
        table.upsert(rows((1, "new")), "second")
        assert table.read().collect() == [(1, "new")]

    def test_compacts_accumulated_deltas(self, table, rows, tmp_path):
        for key in range(6):
            table.upsert(rows((key, "own"), (99, str(key))), f"batch{key}")
        assert_same_rows(
            table.read().collect(), [*((key, "own") for key in range(6)), (99, "5")]
        )
        version_types = [
            path.name.split("-")[1] for path in sorted(Path(tmp_path).iterdir())
        ]
        assert version_types[:2] == ["full", "changes"] and "full" in version_types[2:]

    def test_existing_reader_sees_new_versions(self, spark, table, rows, tmp_path):
        reader = VersionedTable(spark, str(tmp_path), ["key"])
        assert not reader.exists()
        for values in ("a", "bc"):
            for value in values:
                table.upsert(rows((1, value)), f"load-{value}")
            assert reader.read().collect() == [(1, values[-1])]

    def test_writer_expires_only_its_own_versions_and_retains_labels(
        self, spark, rows, tmp_path
    ):
        VersionedTable(spark, str(tmp_path)).replace(
            rows((0, "of an earlier run")), "batch0"
        )
        table = VersionedTable(spark, str(tmp_path), kept_versions=2)
        for key in range(1, 5):
            table.replace(rows((key, "own")), f"batch{key}")
        has_data_files = [
            any(path.glob("part-*")) for path in sorted(tmp_path.iterdir())
        ]
        assert (
            has_data_files == [True, False, False, True, True]
            and len(table.expired_paths()) == 3
        )
        assert not table.replace(
            rows((9, "replayed")), "batch1"
        ) and table.read().collect() == [(4, "own")]

    def test_deltas_without_base_version_apply_to_latest_snapshot(
        self, table, rows, tmp_path
    ):
        rows((1, "a"), (2, "b"), (3, "c")).write.parquet(
            str(tmp_path / "00000001-full-first")
        )
        rows((1, "d")).write.parquet(str(tmp_path / "00000002-changes-second"))
        rows((1, "d"), (2, "e")).write.parquet(str(tmp_path / "00000003-changes-third"))
        table.upsert(rows((4, "f")), "fourth")
        assert_same_rows(
            table.read().collect(), [(1, "d"), (2, "e"), (3, "c"), (4, "f")]
        )

    def test_rejects_path_as_label(self, table, rows):
        with pytest.raises(ValueError, match="label"):
            table.upsert(rows((1, "a")), "../elsewhere")
