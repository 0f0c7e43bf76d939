"""Laws the results obey, whatever the data and its partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of_spark

from cinelex.plans import lookups, rating_rows, ratings, reviews
from cinelex.sources import tables as t


def test_swapping_shards_or_partitions_changes_nothing(spark, odd):
    base = t.ratings(spark, odd)
    movies, raters = t.movies(spark, odd), t.raters(spark, odd)
    swapped = base.withColumn("shard", (F.lit(3) - F.col("shard")).cast("int")).repartition(13)
    for build in [
        lambda r: ratings.movie_rating_summary(r, movies),
        lambda r: ratings.genre_rating_summary(r, movies),
        lambda r: ratings.rating_by_gender(r, movies, raters),
        lambda r: ratings.rating_by_age_group(r, movies, raters),
    ]:
        assert rows_of_spark(build(swapped)) == rows_of_spark(build(base))


def test_histogram_adds_up_to_the_summary(spark, odd):
    r, m = t.ratings(spark, odd), t.movies(spark, odd)
    per_title = ratings.movie_rating_histogram(r, m).groupBy("title").agg(F.sum("n").alias("n"))
    summary = ratings.movie_rating_summary(r, m).select("title", F.col("n_ratings").alias("n"))
    assert rows_of_spark(per_title) == rows_of_spark(summary)


def test_word_counts_add_up_and_frequent_words_are_a_subset(spark, odd):
    tokens = reviews.review_tokens(t.hotel_reviews(spark, odd), t.stopwords(spark, odd))
    freq = reviews.word_frequencies(tokens)
    assert freq.agg(F.sum("count")).first()[0] == tokens.count()
    frequent = reviews.frequent_words(tokens, above=20)
    assert rows_of_spark(frequent) == rows_of_spark(freq.where("count > 20"))


def test_lookups_never_multiply_rows(spark, odd):
    r, m, u = t.ratings(spark, odd), t.movies(spark, odd), t.raters(spark, odd)
    current = lookups.current_movies(m)
    assert current.count() == current.select("movie_id").distinct().count()
    assert rating_rows.rated_with_titles(r, m).count() <= r.count()
    assert rating_rows.star_joined_ratings(r, m, u).count() <= r.count()


def test_at_most_k_rows_per_group(spark, odd):
    tokens = reviews.review_tokens(t.hotel_reviews(spark, odd), t.stopwords(spark, odd))
    top = reviews.top_words_per_category(tokens, k=3)
    sizes = top.groupBy("category").count().collect()
    assert sizes and all(row["count"] <= 3 for row in sizes)
    ranks = top.groupBy("category").agg(F.collect_list("rank").alias("ranks")).collect()
    assert all(sorted(row.ranks) == list(range(1, len(row.ranks) + 1)) for row in ranks)
