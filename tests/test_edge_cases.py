"""Small hand-built inputs for the counting, tie and threshold rules.

All rows here are made up for the test.
"""

from __future__ import annotations

from cinelex.plans import reviews as rv
from cinelex.plans.lookups import current_movies, movie_genres

TOKENS = "word string, category string, aspect string, sentiment string"
REVIEWS = "id bigint, review string, category string, aspect string, sentiment string"


def test_ties_at_the_cut_keep_the_smallest_words(spark):
    rows = [(w, "C", "A", "positive") for w in ["f", "e", "d", "c", "b", "a"]]
    top = rv.top_words_per_category(spark.createDataFrame(rows, TOKENS), "positive")
    assert [(r.rank, r.word) for r in top.orderBy("rank").collect()] == [
        (1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")
    ]


def test_a_word_frequent_everywhere_leads_every_category(spark):
    rows = []
    for cat in ["C1", "C2", "C3"]:
        rows += [("top", cat, "A", "negative")] * 3 + [(f"x{cat}", cat, "A", "negative")]
    top = rv.top_words_per_category(spark.createDataFrame(rows, TOKENS), "negative")
    leaders = {r.category: r.word for r in top.where("rank = 1").collect()}
    assert leaders == {"C1": "top", "C2": "top", "C3": "top"}


def test_null_category_is_its_own_group_and_sentiment_is_case_sensitive(spark):
    rows = [("w", None, "A", "positive"), ("w", None, "A", "Positive"), ("v", "C", "A", "positive")]
    top = rv.top_words_per_category(spark.createDataFrame(rows, TOKENS), "positive")
    assert sorted((r.category or "", r.word, r["count"]) for r in top.collect()) == [
        ("", "w", 1), ("C", "v", 1)
    ]


def test_frequent_words_threshold_is_strict(spark):
    rows = [("five_hundred", "C", "A", "positive")] * 500 + [("more", "C", "A", "positive")] * 501
    got = rv.frequent_words(spark.createDataFrame(rows, TOKENS)).collect()
    assert [(r.word, r["count"]) for r in got] == [("more", 501)]


def test_aspects_count_words_not_reviews(spark):
    reviews = spark.createDataFrame([
        (1, "one two three", "C", "FIRST", "negative"),
        (2, "four", "C", "SECOND", "negative"),
        (3, "five", "C", "SECOND", "negative"),
    ], REVIEWS)
    stop = spark.createDataFrame([("zzz",)], "word string")
    by_words = rv.top_aspects(rv.review_tokens(reviews, stop), "negative")
    assert [(r.rank, r.aspect, r["count"]) for r in by_words.orderBy("rank").collect()] == [
        (1, "FIRST", 3), (2, "SECOND", 2)
    ]
    by_reviews = rv.top_aspects(reviews, "negative", counted="id")
    assert [(r.rank, r.aspect, r["count"]) for r in by_reviews.orderBy("rank").collect()] == [
        (1, "SECOND", 2), (2, "FIRST", 1)
    ]


def test_aspect_ties_put_null_first(spark):
    reviews = spark.createDataFrame([
        (1, "x", "C", None, "positive"), (2, "x", "C", "B", "positive"), (3, "x", "C", "A", "positive"),
    ], REVIEWS)
    top = rv.top_aspects(reviews, "positive", counted="id")
    assert [r.aspect for r in top.orderBy("rank").collect()] == [None, "A", "B"]


def test_category_without_ids_counts_zero(spark):
    reviews = spark.createDataFrame([
        (None, "text", "LONELY", "A", "positive"), (1, "text", "OTHER", "A", "positive"),
    ], REVIEWS)
    counts = {r.category: r["count"] for r in rv.reviews_by_label(reviews, "category").collect()}
    assert counts == {"LONELY": 0, "OTHER": 1}


def test_repeated_stop_words_and_phrases(spark):
    reviews = spark.createDataFrame([(1, "a b b c d", "C", "A", "positive")], REVIEWS)
    stop = spark.createDataFrame([("a",), ("a",), ("c d",)], "word string")
    words = sorted(r.word for r in rv.review_tokens(reviews, stop).collect())
    assert words == ["b", "b", "c", "d"]
    hits = {r.word: r.n_tokens for r in rv.stopword_hits(reviews, stop).collect()}
    assert hits == {"a": 1, "c d": 0}


def test_review_of_only_stop_words_counts_with_zero_tokens(spark):
    reviews = spark.createDataFrame([
        (1, "a a", "C", "A", "positive"), (2, "123", "C", "A", "positive"),
        (3, "b c", "C", "A", "positive"), (4, "", "C", "A", "positive"),
    ], REVIEWS)
    stop = spark.createDataFrame([("a",)], "word string")
    row = rv.review_length_by_category(reviews, stop).first()
    assert (row.n_reviews, row.avg_tokens, row.max_tokens) == (3, 2 / 3, 2)


def test_genre_tags_trim_and_keep_repeats(spark):
    movies = spark.createDataFrame([
        ("7", "Old", "War", 1), ("7", "New", " War||War |\t", 5), ("8", "None", None, 2),
        ("9", "Listed", "(no genres listed)", 3),
    ], "movie_id string, title string, genres string, line_no bigint")
    tags = sorted((r.movie_id, r.genre) for r in movie_genres(movies).collect())
    assert tags == [("7", "War"), ("7", "War"), ("9", "(no genres listed)")]
    assert {r.movie_id: r.title for r in current_movies(movies).collect()} == {
        "7": "New", "8": "None", "9": "Listed"
    }
