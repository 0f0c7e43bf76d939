"""Review text analyses against DuckDB, on the clean and the odd tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of_spark

from cinelex.plans import reports as rep
from cinelex.plans import reviews as rv
from cinelex.sources import tables as t


def _tokens(s, d):
    return rv.review_tokens(t.hotel_reviews(s, d), t.stopwords(s, d))


CASES = [
    ("tokens", _tokens, rv.REVIEW_TOKENS_SQL),
    ("normalized", lambda s, d: rv.normalized_reviews(t.hotel_reviews(s, d)),
     rv.NORMALIZED_REVIEWS_SQL),
    ("word_freq", lambda s, d: rv.word_frequencies(_tokens(s, d)), rv.WORD_FREQUENCIES_SQL),
    ("frequent", lambda s, d: rv.frequent_words(_tokens(s, d)), rv.FREQUENT_WORDS_SQL),
    ("stop_hits", lambda s, d: rv.stopword_hits(t.hotel_reviews(s, d), t.stopwords(s, d)),
     rv.STOPWORD_HITS_SQL),
    ("vocabulary", lambda s, d: rv.category_vocabulary(_tokens(s, d)), rv.CATEGORY_VOCABULARY_SQL),
    ("length",
     lambda s, d: rv.review_length_by_category(t.hotel_reviews(s, d), t.stopwords(s, d)),
     rv.REVIEW_LENGTH_BY_CATEGORY_SQL),
    ("duplicates", lambda s, d: rv.duplicate_reviews(t.hotel_reviews(s, d)),
     rv.DUPLICATE_REVIEWS_SQL),
    ("by_category", lambda s, d: rv.reviews_by_label(t.hotel_reviews(s, d), "category"),
     rv.REVIEWS_BY_CATEGORY_SQL),
    ("by_aspect", lambda s, d: rv.reviews_by_label(t.hotel_reviews(s, d), "aspect"),
     rv.REVIEWS_BY_ASPECT_SQL),
    ("label_matrix", lambda s, d: rv.review_label_matrix(t.hotel_reviews(s, d)),
     rv.REVIEW_LABEL_MATRIX_SQL),
    ("negative_share", lambda s, d: rv.negative_share_by_aspect(t.hotel_reviews(s, d)),
     rv.NEGATIVE_SHARE_BY_ASPECT_SQL),
    ("top_neg_aspects", lambda s, d: rv.top_aspects(_tokens(s, d), "negative"),
     rv.TOP_NEGATIVE_ASPECTS_SQL),
    ("top_pos_aspects", lambda s, d: rv.top_aspects(_tokens(s, d), "positive"),
     rv.TOP_POSITIVE_ASPECTS_SQL),
    ("top_neg_by_review",
     lambda s, d: rv.top_aspects(t.hotel_reviews(s, d), "negative", counted="id"),
     rv.TOP_NEGATIVE_ASPECTS_BY_REVIEW_SQL),
    ("top_pos_by_review",
     lambda s, d: rv.top_aspects(t.hotel_reviews(s, d), "positive", counted="id"),
     rv.TOP_POSITIVE_ASPECTS_BY_REVIEW_SQL),
    ("top_pos_words", lambda s, d: rv.top_words_per_category(_tokens(s, d), "positive"),
     rv.TOP_POSITIVE_WORDS_SQL),
    ("top_neg_words", lambda s, d: rv.top_words_per_category(_tokens(s, d), "negative"),
     rv.TOP_NEGATIVE_WORDS_SQL),
    ("top_cat_words", lambda s, d: rv.top_words_per_category(_tokens(s, d)),
     rv.TOP_CATEGORY_WORDS_SQL),
    ("lean", lambda s, d: rv.word_sentiment_lean(_tokens(s, d)), rv.WORD_SENTIMENT_LEAN_SQL),
    ("aspect_words", lambda s, d: rv.top_words_per_aspect(_tokens(s, d)),
     rv.TOP_WORDS_PER_ASPECT_SQL),
    ("movie_report",
     lambda s, d: rep.movie_rating_report(t.ratings(s, d), t.movies(s, d)),
     rep.MOVIE_RATING_REPORT_SQL),
    ("genre_report",
     lambda s, d: rep.genre_rating_report(t.ratings(s, d), t.movies(s, d)),
     rep.GENRE_RATING_REPORT_SQL),
    ("gender_report",
     lambda s, d: rep.gender_rating_report(t.ratings(s, d), t.movies(s, d), t.raters(s, d)),
     rep.GENDER_RATING_REPORT_SQL),
    ("age_report",
     lambda s, d: rep.age_group_rating_report(t.ratings(s, d), t.movies(s, d), t.raters(s, d)),
     rep.AGE_GROUP_RATING_REPORT_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_oracle(spark, request, scale, name, build, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(build(spark, folder), folder, sql)


def test_no_stop_word_or_upper_case_survives(spark, odd):
    tokens = _tokens(spark, odd)
    stop = {r.word for r in t.stopwords(spark, odd).collect()}
    words = {r.word for r in tokens.select("word").distinct().collect()}
    assert not words & stop
    assert all(w == w.lower() or not any("A" <= c <= "Z" for c in w) for w in words)


def test_category_and_aspect_totals_agree(spark, odd):
    reviews = t.hotel_reviews(spark, odd)
    by_cat = sum(r["count"] for r in rv.reviews_by_label(reviews, "category").collect())
    by_asp = sum(r["count"] for r in rv.reviews_by_label(reviews, "aspect").collect())
    assert by_cat == by_asp == reviews.where("id IS NOT NULL").count()


def test_preview_is_a_sub_multiset(spark, odd):
    reviews = t.hotel_reviews(spark, odd)
    preview = rows_of_spark(rv.preview_rows(reviews))
    assert len(preview) == 10
    everything = rows_of_spark(reviews)
    for row in preview:
        assert row in everything
