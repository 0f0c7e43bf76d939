"""Titles liked by the same raters.

Two titles are alike as far as their admirers are the same people. The overlap of
every pair of titles is counted exactly: each rater adds one to every pair of titles
they like. Pairs that too few raters like don't count, so a pair that does is also liked by
someone besides the few busiest raters. These would make the most pairs by far, but
are only looked up for the pairs that others make. Of the others, a rater who likes very many
titles has them dealt into blocks, and every pair of blocks makes a group of its
own, so that no task meets all of the rater's pairs. Pairs are shuffled as the gaps between sorted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.operators.pairs import pair_counts
from cinelex.operators.relational import LOOKUP_BROADCAST_ROWS, bounded_broadcast, lookup_join, top_k_per_group
from cinelex.plans.learning import dense_ids, numbered, stored
from cinelex.plans.lookups import CURRENT_MOVIES_SQL, movie_titles

LIKED = (4, 5)  # ratings from the first to the second say that the rater likes the title
MIN_BOTH = 5
BLOCK = 256  # titles of one rater that meet under one key
BUSY_BLOCKS = 16  # a rater with more blocks than this is looked up, if among the few busiest


def likes(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """``user_id, title``, once for every title that the rater gave a liking rating; ``titles`` has ``movie_id, title``."""
    liked = ratings.where(F.col("rating").between(*LIKED)).select("user_id", "movie_id")
    return lookup_join(liked, titles, "movie_id", counted=ratings).select("user_id", "title").distinct()


def liked_together(liked: DataFrame, min_both: int = MIN_BOTH, block: int = BLOCK) -> DataFrame:
    """``a, b, n_a, n_b, n_both`` for each pair of titles (a < b) that ``min_both`` raters or more like.

    ``liked`` holds ``user_id, title`` once for each rater and title; titles are best
    given as numbers. ``n_a`` and ``n_b`` are the raters who like either title.
    """
    # A title with fewer admirers can't be in any pair. The others are placed by their admirers, most first.
    sizes = liked.groupBy("title").agg(F.count("*").alias("n")).where(F.col("n") >= min_both)
    places = stored(numbered(sizes, [F.desc("n"), "title"], "place"), "title-places")
    known = stored(lookup_join(liked, places.select("title", "place"), "title").where("user_id is not null").select("user_id", "place"), "known-likes")
    per_rater = stored(known.groupBy("user_id").agg(F.count("*").alias("n")), "likes-per-rater")
    many = per_rater.where(F.col("n") > BUSY_BLOCKS * block).orderBy(F.desc("n"), "user_id")
    busiest = [row.user_id for row in many.limit(min(min_both - 1, 60)).collect()]
    mark = F.lit(0).cast("long")
    for place, rater in enumerate(busiest):
        mark = F.when(F.col("user_id") == rater, F.lit(1 << place).cast("long")).otherwise(mark)
    if busiest:
        marks = known.where(F.col("user_id").isin(busiest)).groupBy("place").agg(F.sum(mark).alias("marks"))
        places = stored(places.join(marks, "place", "left").fillna(0, "marks"), "title-marks")
        known, per_rater = (rows.where(~F.col("user_id").isin(busiest)) for rows in (known, per_rater))
    else:
        places = places.withColumn("marks", F.lit(0).cast("long"))
    busy = per_rater.where(F.col("n") > block).select("user_id", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    dealt = lookup_join(known, busy, "user_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.hash("place"), "blocks")).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    member = F.col("place").cast("long") * 2 + (F.col("block") > F.col("met")).cast("long")
    keys = [F.least("block", "met").alias("first"), F.greatest("block", "met").alias("second")]
    # Few rows make many pairs, so the number of tasks is set here: by size, adaptive execution would choose one.
    tasks = int(liked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = dealt.select("user_id", *keys, member.alias("member")).repartition(tasks, "user_id", "first", "second")
    groups = rows.groupBy("user_id", "first", "second").agg(F.collect_list("member").alias("members"))
    n_pairs = per_rater.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    counts = pair_counts(groups.select("members", (F.col("first") < F.col("second")).alias("apart")), places.count(), int(n_pairs), min_both - len(busiest))
    for side in ("low", "high"):
        found = places.select(F.col("place").alias(side), F.struct("title", F.col("n").alias("fans"), "marks").alias(f"of_{side}"))
        counts = counts.join(bounded_broadcast(found, LOOKUP_BROADCAST_ROWS), side)
    both = F.col("n") + F.bit_count(F.col("of_low.marks").bitwiseAND(F.col("of_high.marks")))
    pairs = counts.select(F.least("of_low", "of_high").alias("a"), F.greatest("of_low", "of_high").alias("b"), both.cast("long").alias("n_both"))
    return pairs.where(F.col("n_both") >= min_both).select(
        F.col("a.title").alias("a"), F.col("b.title").alias("b"), F.col("a.fans").alias("n_a"), F.col("b.fans").alias("n_b"), "n_both"
    )


def similar_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, min_both: int = MIN_BOTH, block: int = BLOCK) -> DataFrame:
    """For each title, the ``k`` others whose admirers overlap most with its own; ties by title.

    The similarity is the raters who like both titles over those who like either.
    """
    titles = stored(movie_titles(movies), "current-titles")
    numbers = stored(dense_ids(titles, "title", "number"), "title-numbers")  # in the titles' order
    numbered_titles = stored(titles.join(numbers, "title").select("movie_id", F.col("number").alias("title")), "movie-numbers")
    liked = stored(likes(ratings, numbered_titles), "likes")
    both = F.col("n_both")
    pairs = liked_together(liked, min_both, block).withColumn("similarity", both / (F.col("n_a") + F.col("n_b") - both))
    way = [F.struct(F.col(one).alias("number"), F.col(other).alias("other")) for one, other in ("ab", "ba")]
    each = pairs.select(F.explode(F.array(*way)).alias("way"), "n_both", "similarity").select("way.*", "n_both", "similarity")
    best = top_k_per_group(each, "number", [F.desc("similarity"), F.asc("other")], k)
    others = numbers.select(F.col("title").alias("similar_title"), F.col("number").alias("other"))
    return best.join(numbers, "number").join(others, "other").select("title", "rank", "similar_title", "n_both", "similarity")


SIMILAR_MOVIES_SQL = f"""
WITH liked AS (
  SELECT DISTINCT user_id, title FROM ratings JOIN ({CURRENT_MOVIES_SQL}) USING (movie_id) WHERE rating BETWEEN {LIKED[0]} AND {LIKED[1]}
),
sizes AS (SELECT title, count(*) AS n FROM liked GROUP BY title),
pairs AS (
  SELECT a.title, b.title AS similar_title, count(*) AS n_both
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.title <> b.title
  GROUP BY ALL HAVING count(*) >= {MIN_BOTH}
)
SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY similarity DESC, similar_title) AS INTEGER) AS rank,
       similar_title, n_both, similarity
FROM (
  SELECT p.*, n_both / (a.n + b.n - n_both) AS similarity
  FROM pairs p JOIN sizes a ON a.title = p.title JOIN sizes b ON b.title = similar_title
)
QUALIFY rank <= 10
"""
