"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import re

from delaylens.llm.queries import secret_spans
from delaylens.llm.secret_scan import find_secrets
from delaylens.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_prose,
    read_texts,
    with_clashing_columns,
    write_corpus,
)

# Fake test credentials; none of them grants access to anything.
EXAMPLE_SECRET = hashlib.sha1(b"from a manual").hexdigest()
LEAKED_SECRET = hashlib.sha1(b"of one owner").hexdigest()
AWS_ACCESS_KEY = "AKIA" + "Q7ZP3M8XW2KD9TB4"
OPAQUE_TOKEN = "q8Zr2LmX0vT7nB4kW9sYd3Hc"

SCHEMA = "doc_id long, text string, source string"


def reference_base_spans(text: str) -> list[tuple[int, int, str, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


def assert_base_spans(spark, folder):
    rows = by_id(secret_spans(spark, folder))
    assert rows.keys() == read_texts(folder).keys()
    for doc_id, text in read_texts(folder).items():
        spans = [
            f"{kind}:{start}:{end}"
            for start, _, kind, end in reference_base_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert rows[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in rows[doc_id].spans.split(",")
            if span and not span.startswith("live")
        ] == spans
    return rows


def test_owner_count_distinguishes_examples_from_live_secrets(cramped_spark):
    rows = [(i, f"use {EXAMPLE_SECRET} here", f"owner{i % 5}") for i in range(90)]
    rows += [(100 + i, f"😀 {LEAKED_SECRET}", "careless") for i in range(40)]
    rows += [
        (200, "password = changeme", None),
        (200, "password = changeme", None),
        (None, f"x {OPAQUE_TOKEN}.", None),
    ]
    rows += [
        (
            300,
            "internationalisations_and_localisations /usr/share/doc/python3/examples 12345678901234567890",
            "a",
        )
    ]
    findings_df = find_secrets(
        with_clashing_columns(
            create_literal_table(cramped_spark, rows, SCHEMA).coalesce(2)
        )
    )
    result = findings_df.select(
        "doc_id", "kind", "start", "end", "n_repositories", "n_owners", "verdict"
    ).collect()
    expected = [(i, "hex", 4, 44, 90, 5, "example") for i in range(90)]
    expected += [(100 + i, "hex", 2, 42, 40, 1, "live") for i in range(40)]
    expected += [
        (200, "assign", 11, 19, 1, 1, "weak"),
        (None, "opaque", 2, 26, 1, 1, "live"),
    ]
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


def test_ignores_opaque_token_shared_by_many_owners(spark):
    rows = [(i, OPAQUE_TOKEN, f"owner{i}") for i in range(3)]
    assert find_secrets(create_literal_table(spark, rows, SCHEMA)).collect() == []
    assert find_secrets(create_literal_table(spark, [], SCHEMA)).collect() == []


def test_secret_with_two_owners_needs_ten_repositories_to_count_as_example(spark):
    rows = [
        (i, f"{EXAMPLE_SECRET} {LEAKED_SECRET if i else ''}", "ab"[i % 2])
        for i in range(10)
    ]
    findings_df = find_secrets(
        create_literal_table(spark, rows, SCHEMA).coalesce(1)
    ).select("n_repositories", "verdict")
    assert set(findings_df.collect()) == {(10, "example"), (9, "live")}


def test_spans_match_base_rules_on_edge_cases(spark, tmp_path):
    texts = [
        f'é😀 Api_Key\' : "{LEAKED_SECRET}" and {AWS_ACCESS_KEY}, {AWS_ACCESS_KEY[:-1]} {EXAMPLE_SECRET[:23]} {EXAMPLE_SECRET[:24]}',
        "token=short secret=abcdef passwd=token=abc toKen\n=abcdefgh toKen=abcdefgh ſecret=abcdefgh",
        "token=token : abcdefgh",
        f"{generate_prose(0, 50_000)} {OPAQUE_TOKEN}",
        *EDGE_CASE_TEXTS,
    ]
    folder = write_corpus(
        tmp_path,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
        [],
    )
    rows = assert_base_spans(spark, folder)
    assert rows[0].spans.startswith(
        "assign:3:55,hex:15:55,live:15:55,access:61:81,live:61:81,"
    )
    assert rows[2].spans == ""
    assert rows[3].spans == f"live:{len(texts[3]) - len(OPAQUE_TOKEN)}:{len(texts[3])}"


def test_assignment_span_includes_key_name_and_live_span_covers_only_value(
    spark, tmp_path
):
    folder = write_corpus(
        tmp_path,
        [{"doc_id": 1, "text": f"😀 passwd = abcdef, TOKEN:'{AWS_ACCESS_KEY}'"}],
        [],
    )
    assert (
        assert_base_spans(spark, folder)[1].spans
        == "assign:2:17,assign:19:46,access:26:46,live:26:46"
    )


def test_rows_with_duplicate_or_null_ids_keep_separate_spans(spark, tmp_path):
    texts = [
        (1, "token=abcdef"),
        (1, "token=abcdef"),
        (1, AWS_ACCESS_KEY),
        (1, None),
        (None, LEAKED_SECRET),
        (None, "plain"),
    ]
    folder = write_corpus(
        tmp_path, [{"doc_id": doc_id, "text": text} for doc_id, text in texts], []
    )
    expected = [
        (1, 1, 0, 0),
        (1, 1, 0, 0),
        (1, 0, 1, 0),
        (1, 0, 0, 0),
        (None, 0, 0, 1),
        (None, 0, 0, 0),
    ]
    assert sorted(
        (row[:4] for row in secret_spans(spark, folder).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_secret_spans_match_reference_scan(spark, sample_folder):
    assert any(row.n_live for row in assert_base_spans(spark, sample_folder).values())
