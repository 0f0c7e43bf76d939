"""Neighbouring words and the words tied to a category."""

from __future__ import annotations

import pytest

from cinelex import jobs
from cinelex.plans import reviews
from cinelex.sources import tables as t
from conftest import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_results_equal_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same_rows(jobs.distinctive_category_words(spark, folder), folder, reviews.DISTINCTIVE_CATEGORY_WORDS_SQL)
    assert_same_rows(jobs.review_phrases(spark, folder), folder, reviews.REVIEW_PHRASES_SQL)


def _reviews(spark, *rows):
    return spark.createDataFrame([(i, text, category, "a", "positive") for i, (text, category) in enumerate(rows)], t.REVIEWS_SCHEMA)


def test_pairs_overlap_and_cross_punctuation(spark):
    # made-up texts
    found = reviews.review_phrases(_reviews(spark, ("a A a", "x"), ("wi-fi", "x"), ("b", "x"), ("", "x"), (None, "x")), 1)
    assert {(r.first_word, r.second_word, r.n_pair) for r in found.collect()} == {("a", "a", 2), ("wi", "fi", 1)}


def test_words_common_everywhere_are_not_distinctive(spark):
    rows = _reviews(spark, ("same pool", "x"), ("same bed", "y"), ("same tea", None))
    stop = spark.createDataFrame([("of",)], t.STOPWORDS_SCHEMA)
    once = reviews.distinctive_category_words(reviews.review_tokens(rows, stop))
    twice = reviews.distinctive_category_words(reviews.review_tokens(rows.unionAll(rows), stop))
    assert {(r.category, r.word) for r in once.collect()} == {("x", "pool"), ("y", "bed"), (None, "tea")}
    assert rows_of_spark(once.select("category", "rank", "word")) == rows_of_spark(twice.select("category", "rank", "word"))
