"""Team-name linking across feeds: exact, short-name, fuzzy and unmatched names."""

from __future__ import annotations

from pyspark.sql import functions as F
from touchline.plans import warehouse


def test_team_alias_review_lists_only_fuzzy_and_unmatched(spark, sf001):
    review = warehouse.team_alias_review(spark, sf001)
    all_names = warehouse.match_team_names(spark, sf001)
    assert {r["method"] for r in review.collect()} <= {"fuzzy", "unmatched"}
    expected = all_names.filter(F.col("method").isin("fuzzy", "unmatched"))
    assert review.exceptAll(expected).count() == 0 and expected.exceptAll(review).count() == 0
