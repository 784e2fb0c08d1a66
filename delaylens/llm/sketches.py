"""Document fingerprints: bottom-k sketches of shingle hashes (Broder, 1997; Cohen and Kaplan, 2007).

A sketch is the ascending array of the k smallest distinct hashes of a text's word shingles. This is a uniform sample
that is consistent across overlapping texts. A text with fewer than k shingles is represented exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.functions.names import named
from delaylens.llm.documents import select_texts, bind_once, split_words
from delaylens.operators.ranking import top_n_per_group

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Column expressions for building and comparing sketches. Estimation error is at most about 1 / sqrt(size)."""

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle at least one word"
            )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of the full lowercased text.

        A text shorter than ``shingle_words`` forms one shingle. A null text, or one without words, has an empty sketch.
        """

        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))
            )
            hashes = F.transform(
                starts,
                lambda start: F.shiftrightunsigned(
                    F.xxhash64(F.slice(words, start, self.shingle_words)), 1
                ),
            )
            return F.when(F.size(words) > 0, hashes).otherwise(F.array())

        return self._bottom(
            F.array_distinct(bind_once(split_words(F.lower(text)), hash_shingles))
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of two shingle sets.

        Merging chunks that overlap by ``shingle_words`` - 1 words gives the sketch of the full text.
        """
        return self._bottom(F.array_union(left, right))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Return 1 if both are empty."""
        union_sketch = self.merge(left, right)
        return _size_ratio(
            F.array_intersect(F.array_intersect(left, right), union_sketch),
            union_sketch,
            F.lit(1.0),
        )

    def containment(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of the left text's shingles found in the right text. Return 1 if the left has none.

        The result is null if the right text is so much longer that its sketch's largest hash is below all of the left's.
        """
        hash_threshold = F.coalesce(
            F.try_element_at(right, F.lit(self.size)), F.lit(_MAX_HASH)
        )
        comparable = bind_once(
            hash_threshold,
            lambda threshold: F.filter(left, lambda value: value <= threshold),
        )
        return _size_ratio(
            F.array_intersect(left, right), comparable, F.when(F.size(left) == 0, 1.0)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
        hash_fraction = (F.try_element_at(sketch, F.lit(self.size)) + 1.0) / float(
            _MAX_HASH
        )
        return F.coalesce(
            (self.size - 1) / hash_fraction, F.size(sketch).cast("double")
        )

    def _bottom(self, distinct_hashes: Column) -> Column:
        return F.slice(F.sort_array(distinct_hashes), 1, self.size)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def sketch_documents(docs: DataFrame, sketcher: BottomK = BottomK()) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and ``distinct_shingles`` for every row, including duplicates and null ids."""
    sketches = select_texts(docs).select(
        "doc_id", sketcher.sketch("text").alias("sketch")
    )
    return sketches.withColumn(
        "distinct_shingles", sketcher.distinct_shingles(F.col("sketch"))
    )


def compare_texts(
    df: DataFrame, first_col: str, second_col: str, sketcher: BottomK = BottomK()
) -> DataFrame:
    """Compare two text columns row by row, such as a page and its next crawl. Nulls are treated as empty text.

    Adds or replaces ``first_sketch``, ``second_sketch``, their ``resemblance``, the ``containment`` of the first
    text in the second, and the first text's ``distinct_shingles``.
    """
    source_cols = {"first_sketch": first_col, "second_sketch": second_col}
    sketches = df.withColumns(
        {
            name: sketcher.sketch(named(text_col))
            for name, text_col in source_cols.items()
        }
    )
    sketch_cols = list(map(F.col, source_cols))
    return sketches.withColumns(
        {
            "resemblance": sketcher.resemblance(*sketch_cols),
            "containment": sketcher.containment(*sketch_cols),
            "distinct_shingles": sketcher.distinct_shingles(sketch_cols[0]),
        }
    )


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Merge the ``sketch`` values in each group, such as the chunks of a document or all documents from a source.

    Null keys are grouped like any other value, and null sketches are treated as empty. Groups can be any size because
    each task emits only its local smallest hashes.
    """
    hashes = sketches.select(
        F.struct(*map(named, keys)).alias("group"),
        F.explode_outer("sketch").alias("hash"),
    )
    smallest = top_n_per_group(
        hashes.distinct(), ["group"], [F.asc_nulls_last("hash")], sketcher.size
    )
    merged = smallest.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def _size_ratio(subset: Column, superset: Column, default: Column) -> Column:
    return F.coalesce(F.try_divide(F.size(subset), F.size(superset)), default)
