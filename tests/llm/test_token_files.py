"""Tests for token files: lossless round trips, Parquet layout and selective reads."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from delaylens.llm.queries import BYTE_TOKENIZER, stored_token_ids
from delaylens.llm.token_files import (
    TokenLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    plan_text,
    generate_prose,
    read_texts,
    with_clashing_columns,
)

ROWS = [
    (None, "no id"),
    (-7, "first"),
    *enumerate(EDGE_CASE_TEXTS),
    (50, "a"),
    (50, "a"),
    (50, "b"),
    (60, generate_prose(0, 20_000)),
]
ROWS += [(100 + seed, generate_prose(seed)) for seed in range(200)]
EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, cramped_spark, tokenizer_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp(request.param) / "corpus"
    layout = TokenLayout(
        request.param, row_group_bytes=8192, page_bytes=1024, documents_per_page=4
    )
    docs = with_clashing_columns(make_documents(cramped_spark, ROWS[::-1]))
    write_token_files(
        docs,
        str(folder),
        str(tokenizer_folder / BYTE_TOKENIZER),
        EOS_TOKEN_ID,
        ["part", "odd.name"],
        layout,
    )
    return folder, request.param


@pytest.fixture(scope="module")
def expected_ids(byte_tokenizer):
    return [
        [*byte_tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, text in ROWS
    ]


def test_round_trip_preserves_rows_order_and_offsets(spark, written, expected_ids):
    rows = read_token_files(spark, str(written[0])).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in rows] == [
        (doc_id, ids) for (doc_id, _), ids in zip(ROWS, expected_ids)
    ]
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        list(map(len, expected_ids))
    ).tolist()
    assert {tuple(row.metadata) for row in rows} == {("mine", "mine")}


def test_files_are_sorted_with_small_row_groups_page_indexes_and_configured_encoding(
    written,
):
    folder, encoding = written
    files = [
        pq.ParquetFile(path) for path in sorted((folder / "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == [doc_id for doc_id, _ in ROWS]
    row_groups = [
        file.metadata.row_group(index)
        for file in files
        for index in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files) > 1
    chunks = [
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    ]
    assert all(chunk.has_column_index and chunk.has_offset_index for chunk in chunks)
    used_encodings = {
        name
        for chunk in chunks
        if chunk.path_in_schema.startswith("token_ids")
        for name in chunk.encodings
    }
    assert (
        ("RLE_DICTIONARY" in used_encodings)
        if encoding == "dictionary"
        else used_encodings == {"DELTA_BINARY_PACKED"}
    )


def test_length_query_pushes_down_filter_and_prunes_token_ids(spark, written):
    plan = plan_text(
        read_token_files(spark, str(written[0]))
        .filter("doc_id = 120")
        .select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,120)" in plan and "token_ids" not in plan


def test_reads_arbitrary_token_ranges(spark, written, expected_ids):
    stream = sum(expected_ids, [])
    for start, end in (
        (3, 2500),
        (len(stream) - 2, len(stream) + 9),
        (len(stream), len(stream) + 1),
    ):
        rows = sorted(
            read_token_range(spark, str(written[0]), start, end)
            .select("start", "token_ids")
            .collect()
        )
        assert sum((ids for _, ids in rows), []) == stream[start:end]


def test_empty_corpus_is_readable_and_incomplete_output_raises(
    spark, tokenizer_folder, tmp_path
):
    write_token_files(
        make_documents(spark, []),
        str(tmp_path / "empty"),
        str(tokenizer_folder / BYTE_TOKENIZER),
    )
    assert read_token_files(spark, str(tmp_path / "empty")).collect() == []
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_stored_token_checksums_match_reference_tokenizer(
    spark, sample_folder, byte_tokenizer
):
    texts = dict(sorted(read_texts(sample_folder).items()))
    expected, offset = [], 0
    for doc_id, encoded in zip(
        texts,
        byte_tokenizer.encode_batch_fast(
            list(texts.values()), add_special_tokens=False
        ),
    ):
        ids = np.array([*encoded.ids, 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(stored_token_ids(spark, sample_folder).collect()) == expected
