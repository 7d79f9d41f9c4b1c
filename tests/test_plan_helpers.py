"""Helpers that shape plans: size-checked broadcasts and fetch-month predicates."""

from __future__ import annotations

import datetime as dt
from touchline.operators.dimensions import broadcast_if_small

UTC = dt.timezone.utc


def _has_broadcast_hint(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_within_the_row_bound(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k INT, v STRING")
    facts = spark.createDataFrame([(i % 4,) for i in range(40)], "k INT")
    small = broadcast_if_small(dim, max_rows=3)
    large = broadcast_if_small(dim, max_rows=2)
    assert _has_broadcast_hint(small)
    assert not _has_broadcast_hint(large)
    # Either way the join result is the same.
    assert sorted(facts.join(small, "k").collect()) == sorted(facts.join(large, "k").collect())
