"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from delaylens.operators.frames import create_literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "It's  a   Test,\n\nisn't it?\nYes. We'll SEE:  1234, 5.6 \n",
    "no break   space  em　\nwide\u0085 next \nline \x1c\x1f x",
    "Straße ÜBER é é ́x İstanbul ΟΔΟΣ Σ 日本語のテキスト 😀👩‍👩‍👧 \x00 �￿",
    "before <|endoftext|>after  <|endoftext|>  <|startoftext|>x <|ENDOFTEXT|>\n<|endoftext|>",
    "\nA starts with a line feed,\r\nand ends with spaces  ",
    "a" * 3000 + " " + "ab" * 700 + " " + "=" * 500,
    "again " * 400,
]
# Names that collide with the operators' internal columns.
CLASHING_NAMES = [
    *"count content length rank line version cell rate fingerprint host label offset part start".split(),
    *"_key _slice _lane _word _bits _runs _id _result".split(),
    "odd.name",
]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate a few lines of sentences made of synthetic words."""
    rng = random.Random(seed)
    syllables = (
        "an ble de er fo gri hu in ka lo mer nu or pa ques ri sto ti un ver".split()
    )
    stop_words = "the of and to in is it on".split()

    def generate_word() -> str:
        is_stop_word = rng.random() < 0.35
        return (
            rng.choice(stop_words)
            if is_stop_word
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )

    lengths = [min(10, num_words - offset) for offset in range(0, num_words, 10)]
    sentences = [
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in lengths
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_documents(spark, texts, num_partitions: int = 3):
    """Create a documents DataFrame from (id, text) pairs, or from plain texts with ids starting at 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_literal_table(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_clashing_columns(docs):
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def read_texts(data_dir: str) -> dict[int, str]:
    """Read the document texts in ``data_dir`` keyed by id, replacing nulls with empty strings."""
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def write_corpus(output_dir: Path, rows: list[dict], labels: list[dict]) -> str:
    fields = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(fields)), output_dir / "documents.parquet"
    )
    label_fields = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    pq.write_table(
        pa.Table.from_pylist(labels, pa.schema(label_fields)),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def by_id(rows) -> dict:
    return {row.doc_id: row for row in rows.collect()}


def plan_text(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
