"""Test the suffix array and line deduplication against a brute-force comparison of all position pairs."""

import random
import re
from collections import Counter
from itertools import takewhile

import pytest

from delaylens.llm.line_dedup import _assign_line_ids, remove_repeated_lines
from delaylens.llm.suffix_array import SuffixArray
from delaylens.session import parallel_map
from tests.llm.corpus import make_documents, plan_text, with_clashing_columns

LONG_LINE = "A line that is long enough to be deleted by itself."
HANDWRITTEN_ROWS = [
    (1, f"{LONG_LINE}\nx\n}}"),
    (2, f"{LONG_LINE}\ny"),
    (3, f"own\n{LONG_LINE}\ny\nend\n}}"),
    (4, f"{LONG_LINE}\ny"),
    (5, f"{LONG_LINE[:49]}\n{LONG_LINE[:50]}"),
    (6, f"{LONG_LINE[:49]}\nbetween\n{LONG_LINE[:50]}\n"),
    (7, "Twice in the table, but only one document, so nothing goes."),
    (7, "Twice in the table, but only one document, so nothing goes."),
    (8, None),
    (9, ""),
    (10, f"{'z' * 200_000}\n{LONG_LINE}\r\n{'z' * 200_000}"),
    (None, LONG_LINE),
]
# The pages are synthetic test data.
FOOTER = "All rights reserved."
PAGES = [
    *(f"top {n}\n{FOOTER}\nmiddle {n}\n\n}}\nend {n}" for n in range(30)),
    *(f"top {n}\n{FOOTER}\nOnly twice.\nend {n}" for n in range(30, 32)),
    *(f"top {n}\nAdvertisement\nend {n}" for n in range(32, 44)),
    *(f"top {n}\nYes.\nend {n}" for n in range(44, 48)),
    *(f"top {n}\n--\n\nHome\n\nContact\n--\nend {n}" for n in range(48, 51)),
    "\n".join(f"verse {n}\nOne refrain." for n in range(30)),
]


def random_corpus() -> list[list[str]]:
    """Generate documents from a tiny alphabet of lines, so that repeats nest and overlap.

    Includes a heavily duplicated document and a periodic one.
    """
    rng = random.Random(1)
    corpus = [
        rng.choices(["a", "bb", "", "cccc"], [5, 3, 1, 1], k=rng.randint(1, 14))
        for _ in range(30)
    ]
    corpus += (
        [["hot", "bb", "copy"]] * 30
        + [["hot", f"own {i}", "a"] for i in range(10)]
        + [["p"] * 12]
    )
    rng.shuffle(corpus)
    return corpus


def common_prefix_length(first: list[str], second: list[str]) -> int:
    return sum(
        1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(first, second))
    )


def reference_line_dedup(
    corpus: list[list[str]], min_chars: int, min_lines: int
) -> list[str]:
    def is_boilerplate(run: list[str]) -> bool:
        doc_frequency = sum(
            any(lines[n : n + len(run)] == run for n in range(len(lines)))
            for lines in corpus
        )
        return doc_frequency >= 3 and bool(re.search(r"\w", "".join(run)))

    seen_suffixes, texts = [], []
    for lines in corpus:
        removed = set()
        for start in range(len(lines)):
            length = max(
                (
                    common_prefix_length(lines[start:], suffix)
                    for suffix in seen_suffixes
                ),
                default=0,
            )
            for end in range(start + min_lines, start + length + 1):
                if len("".join(lines[start:end])) >= min_chars or is_boilerplate(
                    lines[start:end]
                ):
                    removed.update(range(start, end))
            seen_suffixes.append(lines[start:])
        texts.append(
            "\n".join(line for index, line in enumerate(lines) if index not in removed)
        )
    return texts


@pytest.fixture(scope="module")
def results(spark, cramped_spark):
    """Run all scenarios concurrently, since each consists of many small Spark jobs."""
    texts = list(map("\n".join, random_corpus()))

    def collect_suffix_array():
        suffix_array = SuffixArray.of(_assign_line_ids(make_documents(spark, texts)))
        return suffix_array.ranks().collect(), suffix_array.intervals().collect()

    scenarios = {
        "array": collect_suffix_array,
        "skewed": lambda: remove_repeated_lines(
            make_documents(cramped_spark, texts), min_chars=7, min_lines=2
        ).collect(),
        "by hand": lambda: remove_repeated_lines(
            with_clashing_columns(make_documents(spark, HANDWRITTEN_ROWS))
        ),
        "defaults": lambda: remove_repeated_lines(
            make_documents(spark, texts)
        ).collect(),
        "pages": lambda: sorted(
            remove_repeated_lines(
                make_documents(spark, PAGES), lone_word_share=0.2
            ).collect()
        ),
        "empty": lambda: remove_repeated_lines(make_documents(spark, [])).collect(),
    }
    return dict(
        zip(
            scenarios,
            parallel_map(spark, lambda scenario: scenario(), scenarios.values()),
        )
    )


def test_suffix_array_ranks_and_lcp_intervals_match_reference(results):
    corpus = random_corpus()
    line_counts = Counter(line for lines in corpus for line in lines)
    ranks, members = results["array"]

    def get_suffix(position) -> list[str]:
        return list(
            takewhile(
                lambda line: line_counts[line] > 1,
                corpus[position.doc_id][position.line :],
            )
        )

    assert len(ranks) == sum(count for count in line_counts.values() if count > 1)
    alphabet = list(
        dict.fromkeys(
            get_suffix(row)[0] for row in sorted(ranks, key=lambda row: row.rank)
        )
    )
    encoded_suffixes = [list(map(alphabet.index, get_suffix(row))) for row in ranks]
    assert [row.rank for row in ranks] == [
        sum(other < suffix for other in encoded_suffixes) for suffix in encoded_suffixes
    ]
    for member in members:
        interval_rows = [
            row
            for row in ranks
            if common_prefix_length(get_suffix(row), get_suffix(member)) >= member.depth
        ]
        assert member.interval == min(row.rank for row in interval_rows)
        assert (member.origin.doc_id, member.origin.line) == min(
            (row.doc_id, row.line) for row in interval_rows
        )


def test_skewed_dedup_matches_reference(results):
    assert [row.text for row in sorted(results["skewed"])] == reference_line_dedup(
        random_corpus(), 7, 2
    )


def test_short_run_removal_matches_reference(results):
    assert [row.text for row in sorted(results["defaults"])] == reference_line_dedup(
        random_corpus(), 50, 1
    )


def test_frequent_short_footer_is_kept_only_in_first_document(results):
    first, *rest = results["pages"][:32]
    assert (first.text, first.removed_runs) == (PAGES[0], [])
    assert [row.text for row in rest] == [
        page.replace(f"{FOOTER}\n", "") for page in PAGES[1:32]
    ]
    assert all(
        (row.removed_runs, row.n_removed_lines) == ([(1, 1, 0, 1)], 1) for row in rest
    )


def test_distinguishes_short_boilerplate_from_coincidental_repeats(results):
    banner = [0] + [1] * 11
    coincidental = [0] * 4
    menu = [0, 6, 6]
    refrain = [0]
    assert [
        row.n_removed_lines for row in results["pages"][32:]
    ] == banner + coincidental + menu + refrain


def test_handwritten_cases(results):
    rows = sorted(results["by hand"].collect(), key=lambda row: row.doc_id or 99)
    changed = {
        2: "y",
        3: "own\nend\n}",
        4: "",
        6: f"{LONG_LINE[:49]}\nbetween\n",
        10: f"{'z' * 200_000}\n{LONG_LINE}\r",
    }
    assert [(row.doc_id, row.text) for row in rows] == [
        (n, changed.get(n, text)) for n, text in HANDWRITTEN_ROWS
    ]
    assert [row.n_removed_lines for row in rows] == [0, 1, 2, 2, 0, 1, 0, 0, 0, 0, 1, 0]
    assert rows[2].removed_runs == [(1, 2, 2, 0)]
    assert {(row["_runs"], row["line"], row["odd.name"]) for row in rows} == {
        ("mine",) * 3
    }
    assert "Python" not in plan_text(results["by hand"])


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
