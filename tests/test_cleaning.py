"""Tests for data cleaning on small CSV files. All data, including its quality issues, is synthetic."""

import logging
from datetime import datetime

import pytest

from delaylens.cleaning.archive import clean_archive, clean_file
from delaylens.cleaning.notations import (
    DEFAULT_TIMESTAMP_FORMAT,
    infer_timestamp_format,
)
from delaylens.cleaning.tables import clean_reviews
from delaylens.definitions import load_query
from delaylens.operators.frames import create_literal_table
from delaylens.orders.facts import order_facts
from delaylens.sources.csv_files import read_csv_text
from delaylens.sources.csv_records import BrokenCsvError
from delaylens.sources.schemas import (
    APPROVED,
    DELIVERED,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PROMISED,
    PURCHASED,
    SELLERS,
)
from delaylens.sources.tables import read_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.marketplace import write_archive


@pytest.fixture
def clean(spark, tmp_path):
    """Return a function that writes CSV strings to an archive folder and cleans them."""

    def clean_datasets(datasets: dict[str, str], **options):
        (tmp_path / "archive").mkdir(exist_ok=True)
        for name, text in datasets.items():
            (tmp_path / "archive" / f"{name}.csv").write_bytes(text.encode())
        return clean_archive(
            spark, str(tmp_path / "archive"), str(tmp_path / "cleaned"), **options
        )

    return clean_datasets


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: read_csv_text(
        spark, str(tmp_path / "cleaned" / f"{name}_cleaned.csv")
    )


def as_csv(**columns: list) -> str:
    return (
        "\n".join(
            ",".join(map(str, row))
            for row in [columns, *zip(*columns.values(), strict=True)]
        )
        + "\n"
    )


def field_by_column(report, field: str) -> dict:
    (dataset,) = report.cleaned.values()
    return {column.name: getattr(column, field) for column in dataset.columns}


def test_infers_first_type_matching_all_values(clean):
    cases_by_type = {
        "integer": [
            ["007", " -1 ", "+2"],
            ["9223372036854775807", "NA", "-9223372036854775808"],
        ],
        "float": [
            [1, 2, 2**63],
            ["1.", ".5", "-1E3"],
            ["inf", "-Infinity", "1"],
            ["", "NaN", "NA"],
        ],
        "boolean": [["true", "FALSE", "tRuE"]],
        "text": [
            ["1", "2", "1d"],
            ["1", "2", "0x1p3"],
            ["1", "2", "\t3"],
            ["1", "2", "٣"],
            ["true", "false", "1"],
        ],
    }
    columns = {
        f"{dtype}{index}": values
        for dtype, cases in cases_by_type.items()
        for index, values in enumerate(cases)
    }
    assert field_by_column(clean({"types": as_csv(**columns)}), "inferred_type") == {
        name: name[:-1] for name in columns
    }


def test_type_inference_considers_every_row(clean):
    report = clean(
        {
            "long": as_csv(
                a=[*range(5_000), "x"],
                b=[*range(5_000), 0.5],
                c=[*[""] * 5_000, "true"],
            )
        },
        high=1,
    )
    assert field_by_column(report, "inferred_type") == {
        "a": "text",
        "b": "float",
        "c": "boolean",
    }


def test_numeric_looking_ids_are_preserved_as_strings(clean, written):
    clean(
        {
            "ids": as_csv(
                order_id=["007", "7"],
                seller_id=["1" * 32, "1e5"],
                quantity=["007", "7"],
            )
        }
    )
    assert_same_rows(
        written("ids").collect(), [("007", "1" * 32, "7"), ("7", "1e5", "7")]
    )


def test_integer_columns_without_nulls_are_downcast(clean):
    ranges = {
        "uint8": [0, 255],
        "uint16": [0, 256],
        "uint32": [0, 2**32 - 1],
        "int64": [0, 2**32],
        "int8": [-128, 127],
        "int16": [-1, 128],
        "int32": [-(2**15) - 1, 0],
        "integer": [1, ""],
    }
    assert field_by_column(clean({"widths": as_csv(**ranges)}), "final_type") == {
        dtype: dtype for dtype in ranges
    }


def test_cleaned_dataset_is_read_back_with_inferred_types(clean):
    text = as_csv(
        count=[200],
        price=["1e3"],
        paid=["TRUE"],
        note=[" a "],
        sent_at=["2023-03-12 02:30:00"],
        gone=[""],
    )
    df = clean({"typed": text}).read("typed")
    assert [dtype for _, dtype in df.dtypes] == [
        "smallint",
        "double",
        "boolean",
        "string",
        "timestamp_ntz",
    ]
    assert df.collect() == [(200, 1000.0, True, " a ", datetime(2023, 3, 12, 2, 30))]


def test_text_with_two_to_nine_distinct_values_is_categorical(clean):
    columns = {
        f"of{count}": [f"kind {index % count}" for index in range(30)]
        for count in (1, 2, 9, 10)
    }
    types = field_by_column(clean({"kinds": as_csv(**columns)}), "final_type")
    assert types == {
        "of1": "text",
        "of2": "category",
        "of9": "category",
        "of10": "text",
    }


def test_null_ratios_determine_dropped_columns_and_rows(clean, written):
    columns = {
        f"gaps{null_count}": [""] * null_count + ["x"] * (100 - null_count)
        for null_count in (1, 5, 20, 89, 90)
    }
    report = clean({"sparse": as_csv(id=range(100), **columns)})
    assert list(field_by_column(report, "action").values()) == [
        "required",
        "required",
        "kept",
        "kept",
        "kept",
        "dropped",
    ]
    assert list(field_by_column(report, "missing_after").values()) == [
        0,
        0,
        4,
        19,
        88,
        None,
    ]
    assert report.summary().collect() == [("sparse", 100, 6, 99, 5, 1, 1)]
    assert (written("sparse").count(), len(written("sparse").columns)) == (99, 5)


def test_rerun_with_custom_thresholds_overwrites_output(clean, written):
    dataset = {
        "few": as_csv(
            id=[1, 2, 3, 3], some=["", "x", "x", "x"], half=["", "", "y", "y"]
        )
    }
    clean(dataset)
    clean(dataset, high=0.5, low=0.3)
    assert_same_rows(written("few").collect(), [("2", "x"), ("3", "x"), ("3", "x")])


def test_rejects_low_threshold_above_high_threshold(clean):
    with pytest.raises(ValueError, match="thresholds"):
        clean({"any": "id\n1\n"}, high=0.1, low=0.5)


def test_unparseable_timestamps_are_reported_and_treated_as_missing(clean, caplog):
    with caplog.at_level(logging.WARNING):
        report = clean(
            {
                "sales": as_csv(
                    id=range(100),
                    purchase_date=["baddate", "NA", *["2023-01-01 10:00:00"] * 98],
                )
            }
        )
    assert report.time_columns().collect() == [
        (
            "sales",
            "purchase_date",
            DEFAULT_TIMESTAMP_FORMAT.pattern,
            1,
            98,
            1,
            "required",
            98,
        )
    ]
    assert "sales.purchase_date: 1 value(s) are not valid times" in caplog.text


def test_numeric_column_with_timestamp_like_name_stays_numeric(clean):
    assert field_by_column(
        clean({"edits": as_csv(update_count=[1, 2])}), "final_type"
    ) == {"update_count": "uint8"}


def test_preserves_special_characters_in_column_names(clean, written):
    clean(
        {
            "names": 'a.b,it\'s,back`tick,"x, y",{0},created_at{0}\n1,2,3,4,5,2023-01-01 00:00:00\n'
        }
    )
    assert written("names").columns == [
        "a.b",
        "it's",
        "back`tick",
        "x, y",
        "{0}",
        "created_at{0}",
    ]
    assert written("names").count() == 1


def test_malformed_datasets_do_not_block_valid_datasets(clean, tmp_path):
    report = clean(
        {
            "sound": 'a,b\n1,"x,\ny"\n2\n',
            "bare": "a,b\n",
            "empty": "",
            "ragged": "a,b\n1,2\n3,4,5\n",
        }
    )
    statuses = report.statuses().selectExpr(
        "dataset", "status", "final_rows", "final_cols", "length(error) > 0"
    )
    assert_same_rows(
        statuses.collect(),
        [
            ("sound", "cleaned", 2, 2, None),
            ("bare", "cleaned", 0, 2, None),
            ("empty", "failed", None, None, True),
            ("ragged", "failed", None, None, True),
        ],
    )
    assert sorted(path.name for path in (tmp_path / "cleaned").iterdir()) == [
        "bare_cleaned.csv",
        "sound_cleaned.csv",
    ]


def test_reports_invalid_encoding_and_unclosed_quotes(clean, tmp_path):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "latin.csv").write_bytes(
        "id,city\n1,são luz\n".encode("latin-1")
    )
    report = clean(
        {"unclosed": 'id,note\n1,"open\n2,x\n', "stray": 'id,note\n1,5" disk\n2,x\n'}
    )
    assert (
        "not UTF-8" in report.failed["latin"]
        and "inside a quoted field" in report.failed["unclosed"]
    )
    assert report.cleaned["stray"].final_rows == 2


def test_infers_timestamp_format_from_first_value(clean, written):
    text = as_csv(
        id=[1, 2, 3],
        iso_date=["2023-01-01", "2023-12-31 10:00:00", "01/02/2023"],
        day_first_at=["NA", "13/01/2023 08:00", "01/02/2023 09:30"],
        compact_date=[20230312, 20231301, 20240229],
    )
    clean({"mixed": text}, guess_times=True)
    assert_same_rows(
        written("mixed").collect(),
        [
            ("1", "2023-01-01 00:00:00", None, "2023-03-12 00:00:00"),
            ("2", None, "2023-01-13 08:00:00", None),
            ("3", None, "2023-02-01 09:30:00", "2024-02-29 00:00:00"),
        ],
    )


def test_format_inference_skips_null_and_invalid_values_in_part_file_order(
    spark, tmp_path
):
    (tmp_path / "parts.csv").mkdir()
    first_rows = "3/25/23 10:00,unknown,\n1/2/69 0:00,02/30/2023,soon\n"
    (tmp_path / "parts.csv" / "1.csv").write_text("a_at,b_at,c_at\n" + first_rows)
    (tmp_path / "parts.csv" / "2.csv").write_text(
        "a_at,b_at,c_at\n,25/03/2023,\n" + "2023-01-01,01/02/2023,\n" * 5
    )
    report = clean_file(
        spark, str(tmp_path / "parts.csv"), str(tmp_path / "cleaned"), guess_times=True
    )
    assert [
        (column.notation, column.times_lost, column.earliest, column.latest)
        for column in report.columns
    ] == [
        ("M/d/yy H:mm", 5, datetime(1969, 1, 2), datetime(2023, 3, 25, 10)),
        ("d/M/yyyy", 2, datetime(2023, 2, 1), datetime(2023, 3, 25)),
        (None, 1, None, None),
    ]


def test_format_inference_respects_order_by_column(clean):
    text = as_csv(
        order_id="baa", sent_at=["2023-01-01", "25/03/2023 10:00", "3/25/23 10:00"]
    )
    report = clean({"sent": text}, guess_times=True, order_by="order_id")
    assert field_by_column(report, "notation")["sent_at"] == "dd/MM/yyyy HH:mm"


@pytest.mark.parametrize("copy", ["cleaned", "typed"])
def test_fractional_seconds_and_zip_prefixes_round_trip(spark, clean, tmp_path, copy):
    datasets = {
        ORDERS: as_csv(order_id="a", **{PURCHASED: ["2023-01-01 10:00:00.75"]}),
        SELLERS: as_csv(seller_id="st", seller_zip_code_prefix=["01234", "00007"]),
        GEOLOCATION: as_csv(geolocation_zip_code_prefix=["01234", "1234x"]),
    }
    clean(datasets, guess_times=True, typed_folder=str(tmp_path / "typed"))
    tables = read_tables(spark, str(tmp_path / copy), *datasets)
    values = [[row[-1] for row in df.collect()] for df in tables]
    assert values == [
        [datetime(2023, 1, 1, 10, 0, 0, 750_000)],
        ["01234", "00007"],
        ["01234", "1234x"],
    ]


def test_failed_rerun_invalidates_output_until_next_successful_run(
    spark, clean, tmp_path
):
    clean({ORDERS: "order_id\nold\n"})
    (tmp_path / "archive" / f"{ORDERS}.csv").write_text('order_id\n"cut')
    with pytest.raises(BrokenCsvError):
        clean_file(
            spark,
            str(tmp_path / "archive" / f"{ORDERS}.csv"),
            str(tmp_path / "cleaned"),
        )
    with pytest.raises(FileNotFoundError, match="out of date.*inside a quoted field"):
        read_tables(spark, str(tmp_path / "cleaned"), ORDERS)
    clean({ORDERS: "order_id\nnew\n"})
    assert read_tables(spark, str(tmp_path / "cleaned"), ORDERS)[0].collect() == [
        ("new",)
    ]


def test_builds_facts_from_date_only_orders_with_format_inference(
    spark, clean, tmp_path
):
    days = {PURCHASED: [1, 5], APPROVED: [2, 6], DELIVERED: [10, 8], PROMISED: [8, 10]}
    dates = {name: [f"2023-01-{day:02}" for day in pair] for name, pair in days.items()}
    clean(
        {
            ORDERS: as_csv(order_id="ab", **dates),
            ITEMS: as_csv(order_id="ab", seller_id="st"),
        },
        guess_times=True,
    )
    facts = order_facts(*read_tables(spark, str(tmp_path / "cleaned"), ORDERS, ITEMS))
    assert_same_rows(
        (row[-6:] for row in facts.collect()),
        [(1, 9, 7, 2, True, False), (1, 3, 5, -2, False, True)],
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-03-12T02:30:00", "2023-03-12 02:30:00"),
        ("2023-03-12 02:30:00.25", "2023-03-12 02:30:00.25"),
        ("2023-03-12T02:30:00-03:00", "2023-03-12 05:30:00"),
        ("03/04/2023", "2023-03-04 00:00:00"),
        ("25.12.2023 7:05", "2023-12-25 07:05:00"),
        ("Mar 5, 2023 1:15 PM", "2023-03-05 13:15:00"),
        ("5 September 2023", "2023-09-05 00:00:00"),
        ("31.12.68", "2068-12-31 00:00:00"),
        ("2/29/72 0:05", "1972-02-29 00:05:00"),
        ("30/02/2023", None),
        ("soon", None),
    ],
)
def test_parses_timestamp_with_inferred_format(spark, text, expected):
    timestamp_expr = infer_timestamp_format(text).parse_sql("text")
    parsed_df = create_literal_table(spark, [(text,)], "text string").selectExpr(
        f"string({timestamp_expr})"
    )
    assert parsed_df.first()[0] == expected


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder", "empty_folder"])
def test_clean_archive_matches_sql_definitions(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    archive = write_archive(spark, folder, tmp_path / "archive")
    column_report = clean_archive(spark, archive, str(tmp_path / "cleaned")).columns()
    missing_count_expr = "missing_before + times_lost AS missing_before"
    actions_df = column_report.selectExpr(
        "dataset", "column_name", missing_count_expr, "action", "missing_after"
    )
    assert_matches_sql(actions_df, load_query("cleaning_column_report"), folder)
    types_query = (
        f"SELECT * EXCLUDE (ordinal) FROM ({load_query('csv_type_inference')})"
    )
    assert_matches_sql(
        column_report.select("dataset", "column_name", "inferred_type"),
        types_query,
        folder,
    )


def test_single_table_output_excludes_dropped_columns(
    spark, odd_folder, tmp_path, written
):
    reviews = clean_reviews(spark, odd_folder, str(tmp_path / "cleaned")).drop(
        "review_comment_title"
    )
    string_df = reviews.selectExpr(
        *(f"string({name}) AS {name}" for name in reviews.columns)
    )
    assert written("order_reviews").columns == reviews.columns
    assert_same_rows(written("order_reviews").collect(), string_df.collect())
