"""Test that per-group prefix sums do not depend on how the groups are subpartitioned."""

import pytest
from pyspark.sql import functions as F

from delaylens.llm.grouping import with_exclusive_prefix_sum


@pytest.mark.parametrize(
    "lanes",
    [[], ["lane"], ["band", "lane"]],
    ids=["no lanes", "lanes", "lanes in bands"],
)
def test_prefix_sum_is_independent_of_subpartitioning(spark, lanes):
    df = spark.range(100).selectExpr(
        "id", "id % 3 AS kind", "id DIV 7 AS lane", "id DIV 28 AS band"
    )
    prefix_sums = with_exclusive_prefix_sum(
        df, "before", F.col("id"), "kind", lanes, ["id"]
    )
    assert sorted(prefix_sums.select("id", "before").collect()) == [
        (n, sum(range(n % 3, n, 3))) for n in range(100)
    ]
