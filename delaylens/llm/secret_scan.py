"""Detect credentials, and use ownership counts to distinguish live secrets from examples.

An example key from documentation appears under many owners, while a leaked key stays with one owner however often it
is copied. Each candidate is therefore hashed, and distinct repositories and owners are counted per hash across the
corpus. Plaintext values never leave the task that finds them.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from delaylens.functions.names import named
from delaylens.llm.batches import map_texts
from delaylens.llm.documents import select_texts
from delaylens.llm.grouping import null_safe_lookup
from delaylens.sources.scratch import materialize


class DetectionRule(NamedTuple):
    """A regex rule that captures ``group`` from leftmost non-overlapping matches, with minimum length ``shortest``."""

    kind: str
    pattern: str
    group: int
    shortest: int


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Match values assigned to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    DetectionRule("assign", _ASSIGNMENT_PATTERN, 2, 6),
    DetectionRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    DetectionRule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Match any long run of key characters. This is prone to false positives, so a match is only reported if it passes
# the randomness and ownership checks.
OPAQUE_RULE = DetectionRule("opaque", r"[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20)

LIVE, EXAMPLE, WEAK = "live", "example", "weak"

# Keywords that indicate a placeholder value.
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)changeme|dummy|example|placeholder|redacted|sample|your[_-]|xxxx"
)
_CHARACTER_RUN_PATTERN = re.compile(r"[0-9]+|[A-Z]?[a-z]+|[A-Z]+")

_FINDINGS_SCHEMA = pa.schema(
    [
        ("row", pa.int64()),
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("value_sha256", pa.string()),
        ("entropy", pa.float64()),
        ("is_placeholder", pa.bool_()),
        ("match_start", pa.int64()),
    ]
)


@dataclass(frozen=True)
class OwnershipPolicy:
    """Thresholds for classifying candidate secrets.

    A value is an example if it has at least ``example_owners`` owners, or appears in at least ``example_repositories``
    repositories across multiple owners. Any other value needs at least ``live_entropy`` bits of entropy to be live.
    """

    example_owners: int = 3
    example_repositories: int = 10
    live_entropy: float = 32.0


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    policy: OwnershipPolicy = OwnershipPolicy(),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``start``, ``end``, ``value_sha256``, ``entropy``,
    ``match_start``, ``n_repositories``, ``n_owners``, ``verdict`` and the pass-through columns listed in ``carried``.

    ``start`` and ``end`` (exclusive) are the value's offsets in code points. ``match_start`` is the offset of the full
    match, which for an assignment begins at the name.

    The verdict is "example" if the value is widely shared, otherwise "live" if it looks random, otherwise "weak".
    All base rule findings are returned. Opaque strings that do not overlap them are returned only if live.

    Null or empty texts have no findings. Null owners count as a single owner, and likewise for repositories. Findings
    from duplicate rows are deduplicated. Hot keys, such as a value found in a third of the corpus, are aggregated in
    stages and joined in slices.
    """
    ownership_columns = (
        named(owner).cast("string").alias("owner"),
        named(repository).cast("string").alias("repository"),
    )
    texts = select_texts(docs, *ownership_columns, *map(named, carried))
    schema = StructType(
        [*texts.drop("text").schema, *from_arrow_schema(_FINDINGS_SCHEMA)[1:]]
    )
    candidates = materialize(map_texts(texts, _scan_batch, schema).distinct())

    in_many_repositories = (F.col("n_repositories") >= policy.example_repositories) & (
        F.col("n_owners") > 1
    )
    is_widely_shared = (
        F.col("n_owners") >= policy.example_owners
    ) | in_many_repositories
    looks_live = (F.col("entropy") >= policy.live_entropy) & ~F.col("is_placeholder")
    verdict = F.when(is_widely_shared, EXAMPLE).when(looks_live, LIVE).otherwise(WEAK)
    classified = null_safe_lookup(
        candidates, count_owners_and_repositories(candidates), ["value_sha256"], "inner"
    ).withColumn("verdict", verdict)
    findings = classified.where(
        (F.col("kind") != OPAQUE_RULE.kind) | (F.col("verdict") == LIVE)
    )
    return findings.drop("owner", "repository", "is_placeholder")


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count the distinct owners and distinct (owner, repository) pairs for each ``value_sha256``."""
    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    counts_by_owner = occurrences.groupBy("value_sha256", "owner").count()
    return counts_by_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _scan_batch(batch: pa.RecordBatch) -> dict:
    texts = batch["text"]
    rules = (*BASE_RULES, OPAQUE_RULE)
    # Prefilter with Arrow's regex engine, which excludes most texts at a fraction of the cost of locating matches.
    match_mask = np.column_stack(
        [pc.match_substring_regex(texts, rule.pattern) for rule in rules]
    )
    findings = [
        dict(zip(_FINDINGS_SCHEMA.names, (row, *candidate)))
        for row in np.flatnonzero(match_mask.any(axis=1)).tolist()
        for candidate in _find_candidates(
            texts[row].as_py(), compress(rules, match_mask[row])
        )
    ]
    findings_batch = pa.RecordBatch.from_pylist(findings, _FINDINGS_SCHEMA)
    source_columns = {
        name: batch[name].take(findings_batch["row"])
        for name in batch.schema.names
        if name != "text"
    }
    return source_columns | {
        name: findings_batch[name] for name in _FINDINGS_SCHEMA.names[1:]
    }


def _find_candidates(
    text: str, rules: Iterable[DetectionRule]
) -> Iterator[tuple[str, int, int, str, float, bool, int]]:
    is_matched = np.zeros(len(text), bool)
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value, (start, end) = match[rule.group], match.span(rule.group)
            if len(value) < rule.shortest:
                continue
            if rule == OPAQUE_RULE and (
                not _looks_random(value) or is_matched[start:end].any()
            ):
                continue
            is_matched[start:end] = True
            digest = hashlib.sha256(value.encode()).hexdigest()
            yield rule.kind, start, end, digest, _total_entropy_bits(
                value
            ), _PLACEHOLDER_PATTERN.search(value) is not None, match.start()


def _looks_random(value: str) -> bool:
    """Check whether digits, uppercase and lowercase alternate as in a generated key, not a word, path or number."""
    return any(map(str.isdigit, value)) and len(
        _CHARACTER_RUN_PATTERN.findall(value)
    ) >= 0.3 * len(value)


def _total_entropy_bits(value: str) -> float:
    """Return the total Shannon entropy of ``value`` in bits, based on its own character frequencies."""
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
