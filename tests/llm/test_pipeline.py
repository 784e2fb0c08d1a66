"""End-to-end tests for the corpus pipeline, from raw documents to tokens."""

import pytest

import corpus_pipeline
from delaylens.llm.documents import read_documents
from delaylens.session import run_concurrently
from delaylens.sources.scratch import materialize
from tests.llm.corpus import generate_prose, with_clashing_columns, write_corpus

CLEAN = {doc_id: generate_prose(doc_id, 80 + doc_id) for doc_id in range(60)} | {
    60: generate_prose(60, 5000)
}
# Synthetic low-quality documents.
JUNK = {100 + i: generate_prose(100 + i).replace(" ", "$$$ ") for i in range(20)} | {
    120: None,
    121: "",
}
EXACT_DUPLICATES = {200: CLEAN[0], 201: CLEAN[1].replace("\n", " ")}
NEAR_DUPLICATES = {300: CLEAN[60] + " More."}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    texts = CLEAN | JUNK | EXACT_DUPLICATES | NEAR_DUPLICATES
    sources = ["a", "b", "a", "b", None]
    rows = [
        {"doc_id": n, "text": text, "source": sources[n % 5], "lang": "en"}
        for n, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id not in JUNK)}
        for doc_id in texts
        if doc_id % 2 == 0
    ]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), [*rows, rows[2]], labels
    )
    empty_dir = write_corpus(tmp_path_factory.mktemp("no_corpus"), [], [])

    def run_stages():
        results = [with_clashing_columns(read_documents(spark, corpus_dir))]
        for _, stage in corpus_pipeline.STAGES:
            results.append(materialize(stage(spark, results[-1], corpus_dir)))
        return results

    return run_concurrently(
        spark,
        run_stages,
        *(lambda f=f: corpus_pipeline.run(spark, f) for f in (corpus_dir, empty_dir))
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(runs, word_tokenizer):
    input_df, *filtered_dfs, encoded_df = runs[0]
    assert all(df.columns == input_df.columns for df in filtered_dfs)
    quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(row.doc_id for row in df.collect()) for df in filtered_dfs
    )
    assert quality_ids == sorted([2, *CLEAN, *EXACT_DUPLICATES, *NEAR_DUPLICATES])
    assert exact_dedup_ids == [*CLEAN, *NEAR_DUPLICATES]
    assert near_dedup_ids == list(CLEAN)
    assert set(mixed_ids) < set(CLEAN) and len(mixed_ids) > 15
    expected = {
        doc_id: word_tokenizer.encode(CLEAN[doc_id], add_special_tokens=False).ids
        for doc_id in mixed_ids
    }
    assert dict(encoded_df.select("doc_id", "token_ids").collect()) == expected


def test_full_run_matches_stage_by_stage_run(runs):
    assert sorted(runs[1].collect()) == sorted(runs[0][-1].collect())


def test_empty_corpus_produces_no_tokens(runs):
    assert runs[2].collect() == [] and runs[2].columns == runs[1].columns
