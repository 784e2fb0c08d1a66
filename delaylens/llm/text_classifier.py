"""Content-based document quality classifier: logistic regression on features of the full text.

The features describe structure and repetition rather than vocabulary, so one model works for several languages.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.batches import list_array

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ).encode(),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_words_per_line",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_word_pairs",
    "repeated_lines",
    "lines_ending_sentences",
)

_NEWTON_STEPS = 50


def extract_text_features(texts: pa.Array) -> pa.ListArray:
    """Compute the ``FEATURES`` vector for each text, or an empty list for a text without words."""
    features = [_compute_features(text) for text in texts.cast(pa.binary()).to_pylist()]
    return list_array(
        np.array([len(row) for row in features]),
        np.concatenate(features, dtype=np.float32),
    )


@dataclass(frozen=True)
class TextClassifier:
    """Linear model for the log-odds of good quality, with features clipped to the range seen in training."""

    weights: tuple[float, ...] = ()
    lowest: tuple[float, ...] = ()
    highest: tuple[float, ...] = ()
    intercept: float = 0.0
    training_log_odds: float = 0.0

    @classmethod
    def fit(
        cls, examples: DataFrame, max_rows: int, l2_penalty: float = 1.0
    ) -> "TextClassifier":
        """Fit on at most ``max_rows`` rows of ``features`` and a 0/1 ``label``, sampled by a hash of ``doc_id``.

        If the sample lacks either class, return an untrained classifier whose ``evidence`` is always 0.
        """
        sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(2**53)
        # Without this prefilter, every task would send its local top rows to the single task that applies the limit.
        candidates = examples.filter(sample_key * examples.count() < 2 * max_rows + 100)
        sample = (
            candidates.orderBy(sample_key, "doc_id")
            .limit(max_rows)
            .select("features", "label")
            .toArrow()
        )
        labels = sample["label"].to_numpy().astype(float)
        if not 0 < labels.sum() < len(labels):
            return cls()
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(labels), -1)
        )
        # Floor the standard deviation so that near-constant features do not get very large weights.
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.01)
        *coefficients, intercept = _fit_logistic_regression(
            (features - mean) / std, labels, l2_penalty
        )
        weights = np.array(coefficients) / std
        return cls(
            tuple(weights.tolist()),
            tuple(features.min(axis=0).tolist()),
            tuple(features.max(axis=0).tolist()),
            float(intercept - weights @ mean),
            math.log(labels.mean() / (1 - labels.mean())),
        )

    @property
    def is_informed(self) -> bool:
        return bool(self.weights)

    def evidence(self, features: Column) -> Column:
        """Return the log-likelihood ratio of ``features`` for good versus bad documents."""
        terms = (
            F.least(F.greatest(features[index].cast("double"), F.lit(low)), F.lit(high))
            * weight
            for index, (weight, low, high) in enumerate(
                zip(self.weights, self.lowest, self.highest)
            )
        )
        return sum(terms, F.lit(self.intercept - self.training_log_odds))


def _compute_features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return []
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *(
            _BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ).tolist(),
        math.log(len(words)),
        math.log(len(words) / len(lines)),
        math.log(lengths.sum() / len(words)),
        np.count_nonzero((lengths >= 2) & (lengths <= 3)) / len(words),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        1 - (len(set(pairwise(words))) + 1) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines) / len(lines),
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the coefficients followed by the intercept, fitted by Newton's method with backtracking line search."""
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.append(np.full(features.shape[1], l2_penalty), 1e-6)

    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate
        return (
            np.logaddexp(0, log_odds).sum()
            - labels @ log_odds
            + penalty @ candidate**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
