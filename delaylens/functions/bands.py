"""Labelled bins for numeric values."""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """Contiguous, right-closed intervals ``(lower, upper]`` with one label each."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError("bands need one more edge than labels")
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError("band edges must rise")

    def label(self, value: Column) -> Column:
        """Return the value's bin label, or null if the value is null or out of range."""
        label = F.when(value <= self.edges[0], F.lit(None).cast("string"))
        for upper, name in zip(self.edges[1:], self.labels):
            label = label.when(value <= upper, name)
        return label

    def position(self, label: Column) -> Column:
        """Return the 1-based index of a bin label."""
        return F.array_position(F.lit(list(self.labels)), label).cast("int")


# Delay in days. Orders delivered 100 or more days early fall outside all buckets.
DELAY_BUCKETS = Bins(
    edges=(-100, 0, 3, 7, 30, math.inf),
    labels=("On Time", "1-3 Days", "4-7 Days", "8-30 Days", "30+ Days"),
)

# A seller's percentage of late deliveries.
RISK_LEVELS = Bins(
    edges=(-1, 10, 30, 100), labels=("Low Risk", "Medium Risk", "High Risk")
)
