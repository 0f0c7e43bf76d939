"""Ratings in the order of their times: what was known before each, and when a title had a burst of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelex.operators.relational import HOT_KEY_ROWS, hot_keys, lookup_join
from cinelex.operators.sequences import with_prior_totals
from cinelex.plans.learning import stored
from cinelex.plans.lookups import CURRENT_MOVIES_SQL, counted_ratings, movie_titles

DAY = 86_400
BURST_DAYS = 30
MIN_RATINGS = 5
SPAN_COLUMNS = ["title", "first_day", "last_day", "n_ratings", "expected", "score", "avg_inside", "avg_outside"]


def rating_history_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """For every timed rating of a known movie: number and mean of the earlier ratings of its title, and of its rater.

    Only a smaller ts is earlier, so ratings at one time don't see each other.
    Without earlier ratings the mean is null.
    """
    timed = counted_ratings(ratings).where(F.col("ts").isNotNull())
    titled = lookup_join(timed, movie_titles(movies), "movie_id", bound=movies, counted=ratings)
    found = titled.select("shard", "line_no", "user_id", "title", "rating", "ts")
    hot = [hot_keys(rows, key, HOT_KEY_ROWS) for rows, key in ((found, "title"), (ratings, "user_id"))]
    for key, name, often in (("title", "title", hot[0]), ("user_id", "rater", hot[1])):
        found = with_prior_totals(found, key, "ts", "rating", (f"{name}_n", f"{name}_total"), often)
    mean = lambda name: F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_total") / F.col(f"{name}_n")).alias(f"{name}_avg")
    return found.select("shard", "line_no", "user_id", "title", "rating", "title_n", mean("title"), "rater_n", mean("rater"))


RATING_HISTORY_FEATURES_SQL = f"""
SELECT shard, line_no, user_id, title, rating,
       count(*) OVER title AS title_n, avg(rating) OVER title AS title_avg, count(*) OVER rater AS rater_n, avg(rating) OVER rater AS rater_avg
FROM ratings JOIN (SELECT movie_id, title FROM ({CURRENT_MOVIES_SQL})) USING (movie_id) WHERE rating IS NOT NULL AND ts IS NOT NULL
WINDOW title AS (PARTITION BY title ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       rater AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def rating_bursts(ratings: DataFrame, movies: DataFrame, days: int = BURST_DAYS, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Per title, the span of up to ``days`` UTC days whose ratings exceed the usual pace most clearly.

    The usual pace gives a span the share of the title's ratings that it has of all
    ratings. Spans are compared by the likelihood of their number against that
    (a scan statistic); ties go to the earlier span. Ratings are counted per title
    and day first, so a title has one row a day here, whatever its ratings.
    """
    timed = counted_ratings(ratings).where(F.col("ts").isNotNull()).withColumn("day", F.floor(F.col("ts") / DAY).cast("int"))
    per_movie = timed.groupBy("movie_id", "day").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    daily = stored(
        per_movie.join(movie_titles(movies), "movie_id").groupBy("title", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total")),
        "title_days",
    )
    calendar = daily.groupBy("day").agg(F.sum("n").alias("all_n"))  # one row a day
    calendar = calendar.withColumn("all_to", F.sum("all_n").over(Window.orderBy("day"))).withColumn("everything", F.sum("all_n").over(Window.partitionBy()))
    rows = lookup_join(daily, calendar, "day")

    def best_span(title: pd.DataFrame) -> pd.DataFrame:
        title = title.sort_values("day")
        day, n, total, all_n, all_to = (title[c].to_numpy() for c in ("day", "n", "total", "all_n", "all_to"))
        of, n_to, total_to = n.sum(), n.cumsum(), total.cumsum()
        ends = np.searchsorted(day, day + days) - np.arange(len(day))
        first = np.repeat(np.arange(len(day)), ends)
        last = first + np.arange(len(first)) - np.repeat(ends.cumsum() - ends, ends)
        inside = n_to[last] - n_to[first] + n[first]
        expected = of * (all_to[last] - all_to[first] + all_n[first]) / title["everything"].iloc[0]
        counts = np.flatnonzero(inside > expected) if of >= min_ratings else []
        if not len(counts):
            return pd.DataFrame(columns=SPAN_COLUMNS)
        first, last, inside, expected = (values[counts] for values in (first, last, inside, expected))
        score, some = inside * np.log(inside / expected), inside < of
        score[some] += (of - inside[some]) * np.log((of - inside[some]) / (of - expected[some]))
        i = score.argmax()  # the first of equal ones, in order of first and last day
        rated = total_to[last[i]] - total_to[first[i]] + total[first[i]]
        outside = (total_to[-1] - rated) / (of - inside[i]) if some[i] else None
        return pd.DataFrame([(title["title"].iloc[0], day[first[i]], day[last[i]], inside[i], expected[i], score[i], rated / inside[i], outside)], columns=SPAN_COLUMNS)

    # A title has one row a day at most; in Spark's own operators its spans would be sorted, many for each row.
    kinds = ("string", "int", "int", "bigint", *["double"] * 4)
    best = rows.groupBy("title").applyInPandas(best_span, ", ".join(map(" ".join, zip(SPAN_COLUMNS, kinds))))
    return best.withColumns({c: F.date_add(F.lit("1970-01-01").cast("date"), F.col(c)) for c in ("first_day", "last_day")})


RATING_BURSTS_SQL = f"""
WITH daily AS (
  SELECT title, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(rating) AS total
  FROM ratings JOIN ({CURRENT_MOVIES_SQL}) USING (movie_id) WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
spans AS (
  SELECT a.title, a.day AS first_day, b.day AS last_day, sum(c.n) AS n, sum(c.total) AS total
  FROM daily a JOIN daily b ON a.title = b.title AND b.day BETWEEN a.day AND a.day + {BURST_DAYS - 1}
  JOIN daily c ON c.title = a.title AND c.day BETWEEN a.day AND b.day GROUP BY ALL
),
whole AS (SELECT title, sum(n) AS of, sum(total) AS of_total FROM daily GROUP BY title HAVING sum(n) >= {MIN_RATINGS}),
calendar AS (SELECT day, sum(n) AS n FROM daily GROUP BY day),
usual AS (
  SELECT s.*, of, of_total, of * (SELECT sum(n) FROM calendar WHERE day BETWEEN first_day AND last_day) / (SELECT sum(n) FROM calendar) AS e
  FROM spans s JOIN whole USING (title)
),
scored AS (
  SELECT *, n * ln(n / e) + CASE WHEN n < of THEN (of - n) * ln((of - n) / (of - e)) ELSE 0 END AS score FROM usual WHERE n > e
)
SELECT title, first_day, last_day, CAST(n AS BIGINT) AS n_ratings, e AS expected, score, total / n AS avg_inside,
       CASE WHEN n < of THEN (of_total - total) / (of - n) END AS avg_outside
FROM scored QUALIFY row_number() OVER (PARTITION BY title ORDER BY round(score, 9) DESC, first_day, last_day) = 1
"""
