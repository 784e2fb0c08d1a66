"""Test merge trees against a naive quadratic BPE, and full-text encoding against the tokenizers library."""

import hashlib
import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from delaylens.llm import pieces
from delaylens.llm.bpe import BytePairCodec, decode_documents, encode_documents
from delaylens.llm.merge_trees import MergeRules, merge_words
from delaylens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from delaylens.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_prose,
    read_texts,
    with_clashing_columns,
)

FRAGMENTS = [*"aAzs't ,.\n\r\t!1é́ \u0085 à日", "  ", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def codecs(request, tokenizer_folder):
    definition = (tokenizer_folder / request.param).read_text(encoding="utf-8")
    return BytePairCodec(definition), Tokenizer.from_str(definition)


def assert_matches_library(codec, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(row, skip_special_tokens=False) for row in expected
    ]


def reference_bpe_merge(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        word = [*word[:index], merges[rank][2], *word[index + 2 :]]
    return word


@pytest.mark.parametrize("count", [5, 400])
def test_merges_leftmost_lowest_rank_pair_first(count):
    rng = random.Random(count)
    merges = {
        (rng.randrange(new_id), rng.randrange(new_id)): new_id
        for new_id in range(2, 30)
        for _ in range(3)
    }
    merges = [(*pair, merged) for pair, merged in merges.items()]
    rng.shuffle(merges)
    words = [
        rng.choices(range(2), k=rng.choice([0, 1, 2, 3, 4, 7, 8, 9, 70]))
        for _ in range(count)
    ]
    ids, lengths = merge_words(
        np.array(sum(words, [])), np.array(list(map(len, words))), MergeRules(merges)
    )
    merged = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert merged == [reference_bpe_merge(word, merges) for word in words]


def test_breaks_ties_by_leftmost_position():
    ids, _ = merge_words(np.array([0, 0, 0]), np.array([3]), MergeRules([(0, 0, 1)]))
    assert ids.tolist() == [1, 0]


def test_edge_cases_and_long_word_match_library(codecs):
    assert_matches_library(
        *codecs,
        [text or "" for text in EDGE_CASE_TEXTS]
        + [generate_prose(1, 3000).replace(" ", "").replace(".", "")],
    )
    assert_matches_library(*codecs, [""])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
        | st.text(max_size=12),
        max_size=6,
    )
)
def test_splitting_into_pieces_preserves_token_ids(codecs, texts):
    assert_matches_library(*codecs, texts)


def test_cache_eviction_preserves_token_ids(codecs, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 500)
    for seed in range(4):
        assert_matches_library(*codecs, [generate_prose(seed)])


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    model = {
        "type": "BPE",
        "unk_token": "?",
        "vocab": {"?": 0, "a": 1, " ": 2, "a ": 3},
        "merges": [["a", " "]],
    }
    steps = dict.fromkeys(["normalizer", "pre_tokenizer", "post_processor", "decoder"])
    definition = json.dumps(
        {"version": "1.0", "added_tokens": [], "model": model, **steps}
    )
    assert_matches_library(
        BytePairCodec(definition), Tokenizer.from_str(definition), ["aaa aa b a", ""]
    )


def test_byte_level_encoding_round_trips(spark, tokenizer_folder):
    path = str(tokenizer_folder / BYTE_TOKENIZER)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, generate_prose(2, 60_000)),
    ]
    decoded = decode_documents(
        encode_documents(with_clashing_columns(make_documents(spark, rows, 1)), path),
        path,
    )
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(
        ((n, text or "") for n, text in rows), key=repr
    )
    assert encode_documents(make_documents(spark, []), path).collect() == []

    invalid_ids = create_literal_table(
        spark,
        [(0, None), (1, [0, None, -5, 999_999, 1])],
        "doc_id long, token_ids array<int>",
    )
    assert {
        row.text for row in decode_documents(invalid_ids.coalesce(1), path).collect()
    } == {"", '!"'}


def test_rejects_unsupported_options(tokenizer_folder):
    definition = json.loads(
        (tokenizer_folder / WORD_TOKENIZER).read_text(encoding="utf-8")
    )
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(json.dumps(definition))


def test_job_digests_match_library(spark, sample_folder, word_tokenizer):
    texts = read_texts(sample_folder)
    rows = by_id(bpe_round_trip(spark, sample_folder))
    assert rows.keys() == texts.keys()
    for doc_id, encoded in zip(
        texts,
        word_tokenizer.encode_batch_fast(
            list(texts.values()), add_special_tokens=False
        ),
    ):
        hash_inputs = " ".join(map(str, encoded.ids)), word_tokenizer.decode(
            encoded.ids, skip_special_tokens=False
        )
        assert rows[doc_id] == (
            doc_id,
            len(encoded),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )
