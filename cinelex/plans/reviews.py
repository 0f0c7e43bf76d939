"""Review text analytics: cleaning, tokens, word counts and label counts.

Plan shape. Tokens are produced by a generator (``explode``) over built-in
string expressions and filtered against the stop-word list with an anti join.
The stop-word list is broadcast only after a row-count check, so the token
stream is never shuffled for it; a list too large for that falls back to a
shuffle join. Every count is a hash aggregation that combines map-side, so a
dominant word, category or aspect sends one partial row per task. Per-category
rankings use a window group limit that also runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.functions.text import has_text, normalize_text, text_words
from cinelex.operators.relational import (
    bounded_broadcast,
    count_by_key,
    top_k,
    top_k_per_group,
)

LABELS = ["category", "aspect", "sentiment"]

# A stop-word list is broadcast to every task only up to this many rows.
STOPWORD_BROADCAST_ROWS = 1_000_000

FREQUENT_ABOVE = 500
TOP_K = 5


def _stop_list(stopwords: DataFrame) -> DataFrame:
    return bounded_broadcast(stopwords.select("word"), STOPWORD_BROADCAST_ROWS)


def review_words(reviews: DataFrame) -> DataFrame:
    """Reviews with text, as ``words`` (array) plus the three labels and ``id``."""
    return reviews.where(has_text("review")).select(
        "id", *LABELS, text_words("review").alias("words")
    )


def candidate_tokens(reviews: DataFrame) -> DataFrame:
    """One row per word of every review with text, before stop words are removed.

    ``explode_outer`` plus a null filter rather than ``explode``: for an inner
    explode the optimizer adds a ``size(words) > 0`` filter below the
    generator, which evaluates the tokenizing regular expression a second time
    per review.
    """
    words = review_words(reviews).select(F.explode_outer("words").alias("word"), *LABELS)
    return words.where(F.col("word").isNotNull())


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Tokens whose ``word`` is not exactly a listed stop word (an anti join).

    Repeated list entries change nothing and phrases never match a token.
    """
    return tokens.join(_stop_list(stopwords), "word", "left_anti")


def mark_stopwords(tokens: DataFrame, stopwords: DataFrame, flag: str = "is_stop") -> DataFrame:
    """Tokens with a boolean ``flag`` telling whether the word is a stop word; no row is dropped.

    The list is de-duplicated first, so a word listed twice does not double
    its tokens.
    """
    listed = bounded_broadcast(
        stopwords.select(F.col("word").alias("_stop")).distinct(), STOPWORD_BROADCAST_ROWS
    )
    marked = tokens.join(listed, F.col("word") == F.col("_stop"), "left")
    return marked.withColumn(flag, F.col("_stop").isNotNull()).drop("_stop")


def review_tokens(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Cleaned review words without stop words: ``word, category, aspect, sentiment``.

    Rows with null or empty review are skipped; repeated rows and repeated
    words are kept; labels are copied unchanged. Stop words match whole tokens
    exactly, so repeated list entries change nothing and phrases never match.
    """
    return remove_stopwords(candidate_tokens(reviews), stopwords)


REVIEW_TOKENS_SQL = """
SELECT word, category, aspect, sentiment FROM (
  SELECT unnest(regexp_extract_all(lower(review), '[a-zA-ZÀ-ỹ]+')) AS word, category, aspect, sentiment
  FROM hotel_reviews WHERE review IS NOT NULL AND review <> ''
) WHERE word NOT IN (SELECT word FROM stopwords)
"""


def normalized_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with text, their labels and ``review_norm``: lowercased, non-letters blanked."""
    return reviews.where(has_text("review")).select(
        "id", *LABELS, normalize_text("review").alias("review_norm")
    )


NORMALIZED_REVIEWS_SQL = """
SELECT id, category, aspect, sentiment,
       regexp_replace(lower(review), '[^a-zA-ZÀ-ỹ\\t\\n\\x0B\\f\\r ]', ' ', 'g') AS review_norm
FROM hotel_reviews WHERE review IS NOT NULL AND review <> ''
"""


# ---------------------------------------------------------------------------
# Word counts
# ---------------------------------------------------------------------------


def word_frequencies(tokens: DataFrame) -> DataFrame:
    """Occurrences of every word among the tokens."""
    return count_by_key(tokens, "word")


WORD_FREQUENCIES_SQL = f"SELECT word, count(*) AS count FROM ({REVIEW_TOKENS_SQL}) GROUP BY word"


def frequent_words(tokens: DataFrame, above: int = FREQUENT_ABOVE) -> DataFrame:
    """Words occurring strictly more than ``above`` times, most frequent first, then by word."""
    return (
        word_frequencies(tokens)
        .where(F.col("count") > above)
        .orderBy(F.desc("count"), F.asc("word"))
    )


FREQUENT_WORDS_SQL = f"""
SELECT word, count FROM ({WORD_FREQUENCIES_SQL}) WHERE count > {FREQUENT_ABOVE}
ORDER BY count DESC, word
"""


def stopword_hits(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per distinct stop word, how many candidate tokens it removes (0 when none)."""
    listed = stopwords.select("word").distinct()
    hits = (
        candidate_tokens(reviews)
        .select("word")
        .join(bounded_broadcast(listed, STOPWORD_BROADCAST_ROWS), "word", "left_semi")
        .groupBy("word")
        .agg(F.count("*").alias("n_tokens"))
    )
    return listed.join(hits, "word", "left").select(
        "word", F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long").alias("n_tokens")
    )


STOPWORD_HITS_SQL = """
WITH cand AS (
  SELECT unnest(regexp_extract_all(lower(review), '[a-zA-ZÀ-ỹ]+')) AS word
  FROM hotel_reviews WHERE review IS NOT NULL AND review <> ''
)
SELECT s.word, count(c.word) AS n_tokens
FROM (SELECT DISTINCT word FROM stopwords) s LEFT JOIN cand c ON c.word = s.word
GROUP BY s.word
"""


def category_vocabulary(tokens: DataFrame) -> DataFrame:
    """Per token category: number of tokens and of distinct words.

    Counted in two levels, (category, word) then category, so the distinct
    count needs no row expansion and a large category is spread over many
    tasks in the first level.
    """
    per_word = tokens.groupBy("category", "word").agg(F.count("*").alias("n"))
    return per_word.groupBy("category").agg(
        F.sum("n").alias("n_tokens"), F.count("*").alias("n_words")
    )


CATEGORY_VOCABULARY_SQL = f"""
SELECT category, count(*) AS n_tokens, count(DISTINCT word) AS n_words
FROM ({REVIEW_TOKENS_SQL}) GROUP BY category
"""


def review_length_by_category(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per category of reviews with text: how many, and their mean and largest token count.

    A review's token count is what :func:`review_tokens` makes of it, zero
    included. Tokens are marked (not dropped) against the stop list so that
    a review made only of stop words still counts with 0; the per-review count
    combines map-side, because a review's tokens stay in its partition.
    """
    rows = review_words(reviews).select(
        F.monotonically_increasing_id().alias("rid"), "category", "words"
    )
    marks = mark_stopwords(
        rows.select("rid", "category", F.explode_outer("words").alias("word")), stopwords
    )
    per_review = marks.groupBy("rid", "category").agg(
        F.count(F.when(~F.col("is_stop"), F.col("word"))).alias("n_tokens")
    )
    return per_review.groupBy("category").agg(
        F.count("*").alias("n_reviews"),
        F.avg("n_tokens").alias("avg_tokens"),
        F.max("n_tokens").cast("long").alias("max_tokens"),
    )


REVIEW_LENGTH_BY_CATEGORY_SQL = """
WITH rows AS (
  SELECT row_number() OVER () AS rid, category,
         regexp_extract_all(lower(review), '[a-zA-ZÀ-ỹ]+') AS words
  FROM hotel_reviews WHERE review IS NOT NULL AND review <> ''
), toks AS (
  SELECT rid, unnest(words) AS word FROM rows
), counts AS (
  SELECT rid, count(*) FILTER (WHERE word NOT IN (SELECT word FROM stopwords)) AS n
  FROM toks GROUP BY rid
)
SELECT r.category, count(*) AS n_reviews, avg(coalesce(c.n, 0)) AS avg_tokens,
       CAST(max(coalesce(c.n, 0)) AS BIGINT) AS max_tokens
FROM rows r LEFT JOIN counts c USING (rid) GROUP BY r.category
"""


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of at least two reviews whose cleaned words are identical.

    The key is the words joined by single spaces, so case, punctuation and
    spacing do not matter. Reviews with no words are ignored.
    """
    keyed = (
        review_words(reviews)
        .select("id", F.array_join("words", " ").alias("text"))
        .where(F.col("text") != "")
        .withColumn("h", F.xxhash64("text"))
    )
    # Only rows whose text hash repeats can be duplicates: find those hashes
    # with a shuffle of 8-byte keys, so that unique texts never cross the network.
    repeated = keyed.groupBy("h").agg(F.count("*").alias("c")).where(F.col("c") >= 2).select("h")
    candidates = keyed.join(repeated, "h", "left_semi")
    per_id = candidates.groupBy("text", "id").agg(F.count("*").alias("n"))
    return (
        per_id.groupBy("text")
        .agg(F.sum("n").alias("n_rows"), F.count("id").alias("n_ids"))
        .where(F.col("n_rows") >= 2)
    )


DUPLICATE_REVIEWS_SQL = """
SELECT text, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM (
  SELECT id, array_to_string(regexp_extract_all(lower(review), '[a-zA-ZÀ-ỹ]+'), ' ') AS text
  FROM hotel_reviews WHERE review IS NOT NULL AND review <> ''
) WHERE text <> '' GROUP BY text HAVING count(*) >= 2
"""


# ---------------------------------------------------------------------------
# Label counts on raw review rows
# ---------------------------------------------------------------------------


def reviews_by_label(reviews: DataFrame, label: str) -> DataFrame:
    """Raw rows per label value (null is a group), counting rows whose id is not null."""
    return count_by_key(reviews, label, counted="id")


REVIEWS_BY_CATEGORY_SQL = "SELECT category, count(id) AS count FROM hotel_reviews GROUP BY category"
REVIEWS_BY_ASPECT_SQL = "SELECT aspect, count(id) AS count FROM hotel_reviews GROUP BY aspect"


def review_label_matrix(reviews: DataFrame) -> DataFrame:
    """Rows per (category, aspect, sentiment) combination, null ids included."""
    return count_by_key(reviews, LABELS, name="n_reviews")


REVIEW_LABEL_MATRIX_SQL = """
SELECT category, aspect, sentiment, count(*) AS n_reviews
FROM hotel_reviews GROUP BY category, aspect, sentiment
"""


def negative_share_by_aspect(reviews: DataFrame) -> DataFrame:
    """Per non-null aspect, the share of its positive-or-negative rows that are negative."""
    rows = reviews.where(
        F.col("aspect").isNotNull() & F.col("sentiment").isin("positive", "negative")
    )
    return (
        rows.groupBy("aspect")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count(F.when(F.col("sentiment") == "negative", 1)).alias("n_negative"),
        )
        .withColumn("negative_share", F.col("n_negative") / F.col("n_reviews"))
    )


NEGATIVE_SHARE_BY_ASPECT_SQL = """
SELECT aspect, count(*) AS n_reviews, count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'negative') / count(*) AS negative_share
FROM hotel_reviews WHERE aspect IS NOT NULL AND sentiment IN ('positive', 'negative')
GROUP BY aspect
"""


def preview_rows(reviews: DataFrame, n: int = 10) -> DataFrame:
    """``n`` raw review rows unchanged (all rows when fewer); which rows is open."""
    return reviews.select("id", "review", *LABELS).limit(n)


# ---------------------------------------------------------------------------
# Rankings
# ---------------------------------------------------------------------------


def top_aspects(rows: DataFrame, sentiment: str, k: int = TOP_K, counted: str | None = None) -> DataFrame:
    """The ``k`` aspects with the most rows of exactly ``sentiment``; ties by aspect, null first.

    Given tokens this counts words; given raw reviews with ``counted="id"`` it
    counts reviews that have an id.
    """
    counts = count_by_key(rows.where(F.col("sentiment") == sentiment), "aspect", counted=counted)
    ranked = top_k(counts, [F.desc("count"), F.asc_nulls_first("aspect")], k)
    return ranked.select("rank", "aspect", "count")


def _top_aspects_sql(source: str, sentiment: str, counted: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, aspect ASC NULLS FIRST) AS INTEGER) AS rank,
       aspect, count FROM (
  SELECT aspect, count({counted}) AS count FROM ({source}) WHERE sentiment = '{sentiment}'
  GROUP BY aspect
) ORDER BY count DESC, aspect ASC NULLS FIRST LIMIT 5
"""


TOP_NEGATIVE_ASPECTS_SQL = _top_aspects_sql(REVIEW_TOKENS_SQL, "negative", "*")
TOP_POSITIVE_ASPECTS_SQL = _top_aspects_sql(REVIEW_TOKENS_SQL, "positive", "*")
TOP_NEGATIVE_ASPECTS_BY_REVIEW_SQL = _top_aspects_sql("SELECT * FROM hotel_reviews", "negative", "id")
TOP_POSITIVE_ASPECTS_BY_REVIEW_SQL = _top_aspects_sql("SELECT * FROM hotel_reviews", "positive", "id")


def top_words_per_category(tokens: DataFrame, sentiment: str | None = None, k: int = TOP_K) -> DataFrame:
    """Per category (null is a group), the ``k`` most frequent words; ties by word.

    With ``sentiment`` only tokens whose sentiment equals it exactly count.
    """
    if sentiment is not None:
        tokens = tokens.where(F.col("sentiment") == sentiment)
    counts = count_by_key(tokens, ["category", "word"])
    ranked = top_k_per_group(counts, "category", [F.desc("count"), F.asc("word")], k)
    return ranked.select("category", "rank", "word", "count")


def _top_words_sql(sentiment: str | None) -> str:
    where = f"WHERE sentiment = '{sentiment}'" if sentiment else ""
    return f"""
SELECT category, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY count DESC, word) AS rank FROM (
    SELECT category, word, count(*) AS count FROM ({REVIEW_TOKENS_SQL}) {where}
    GROUP BY category, word
  )
) WHERE rank <= 5
"""


TOP_POSITIVE_WORDS_SQL = _top_words_sql("positive")
TOP_NEGATIVE_WORDS_SQL = _top_words_sql("negative")
TOP_CATEGORY_WORDS_SQL = _top_words_sql(None)


# ---------------------------------------------------------------------------
# Sentiment-labelled words
# ---------------------------------------------------------------------------

LEAN_MIN_TOKENS = 100


def word_sentiment_lean(tokens: DataFrame, min_tokens: int = LEAN_MIN_TOKENS) -> DataFrame:
    """Per word with at least ``min_tokens`` positive or negative tokens: counts and positive share.

    Only tokens whose sentiment is exactly 'positive' or 'negative' count.
    Words far from the overall share lean one way; rare words are left out
    because their share says little.
    """
    labelled = tokens.where(F.col("sentiment").isin("positive", "negative"))
    counts = labelled.groupBy("word").agg(
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("n_positive"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("n_negative"),
    )
    total = F.col("n_positive") + F.col("n_negative")
    return counts.where(total >= min_tokens).withColumn("positive_share", F.col("n_positive") / total)


WORD_SENTIMENT_LEAN_SQL = f"""
SELECT word, count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share
FROM ({REVIEW_TOKENS_SQL}) WHERE sentiment IN ('positive', 'negative')
GROUP BY word HAVING count(*) >= {LEAN_MIN_TOKENS}
"""


def top_words_per_aspect(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per aspect and sentiment ('positive' or 'negative'), the ``k`` most frequent words; ties by word."""
    labelled = tokens.where(F.col("sentiment").isin("positive", "negative"))
    counts = count_by_key(labelled, ["aspect", "sentiment", "word"])
    ranked = top_k_per_group(counts, ["aspect", "sentiment"], [F.desc("count"), F.asc("word")], k)
    return ranked.select("aspect", "sentiment", "rank", "word", "count")


TOP_WORDS_PER_ASPECT_SQL = f"""
SELECT aspect, sentiment, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY aspect, sentiment ORDER BY count DESC, word) AS rank
  FROM (
    SELECT aspect, sentiment, word, count(*) AS count FROM ({REVIEW_TOKENS_SQL})
    WHERE sentiment IN ('positive', 'negative') GROUP BY aspect, sentiment, word
  )
) WHERE rank <= 5
"""


# ---------------------------------------------------------------------------
# Words that belong together, and words that belong to a category
# ---------------------------------------------------------------------------

PHRASE_MIN_COUNT = 100


def distinctive_category_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per category (null is a group), the ``k`` words most tied to it, with a likelihood-ratio score.

    A word's tokens in the category are held against the number expected if
    all categories used it alike. Words at or below that number are left out,
    so words that are frequent everywhere don't appear. Ties go by word.
    """
    counts = count_by_key(tokens, ["category", "word"])
    words = counts.groupBy("word").agg(F.sum("count").alias("_word"))
    sizes = counts.groupBy(F.col("category").alias("_name")).agg(F.sum("count").alias("_size"))
    joined = (
        counts.join(words, "word")
        .join(sizes, F.col("category").eqNullSafe(F.col("_name")))
        .withColumn("_all", sizes.select(F.sum("_size")).scalar())
    )
    wide = "decimal(19,0)"  # products of two counts may not fit 64 bits
    above = F.col("count").cast(wide) * F.col("_all").cast(wide) > F.col("_word").cast(wide) * F.col("_size").cast(wide)
    here, elsewhere = F.col("count"), F.col("_word") - F.col("count")
    expected = F.col("_word").cast("double") * F.col("_size") / F.col("_all")
    rest = F.when(elsewhere > 0, elsewhere * F.ln(elsewhere / (F.col("_word") - expected))).otherwise(0.0)
    scored = joined.where(above).withColumn("score", 2 * (here * F.ln(here / expected) + rest))
    ranked = top_k_per_group(scored, "category", [F.desc("score"), F.asc("word")], k)
    return ranked.select("category", "rank", "word", "count", "score")


DISTINCTIVE_CATEGORY_WORDS_SQL = f"""
WITH c AS (SELECT category, word, count(*) AS a FROM ({REVIEW_TOKENS_SQL}) GROUP BY ALL),
t AS (
  SELECT *, sum(a) OVER (PARTITION BY word) AS w, sum(a) OVER (PARTITION BY category) AS s, sum(a) OVER () AS n FROM c
),
e AS (SELECT category, word, a, w - a AS b, w, CAST(w AS DOUBLE) * s / n AS e FROM t WHERE a * n > w * s),
r AS (
  SELECT category, word, a AS count,
         2 * (a * ln(a / e) + CASE WHEN b > 0 THEN b * ln(b / (w - e)) ELSE 0 END) AS score FROM e
)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, count, score
FROM r QUALIFY rank <= {TOP_K}
"""


def review_phrases(reviews: DataFrame, min_count: int = PHRASE_MIN_COUNT) -> DataFrame:
    """Pairs of neighbouring words found at least ``min_count`` times, and their lift over chance.

    Pairs are counted before stop words are removed. The lift is the pair's
    count over the one expected if first and second words met at random.
    """
    words, rest = F.col("words"), F.greatest(F.size("words") - 1, F.lit(0))
    pairs = review_words(reviews).select(
        F.explode(F.arrays_zip(F.slice(words, 1, rest).alias("first"), F.slice(words, 2, rest).alias("second"))).alias("pair")
    )
    counts = (
        pairs.select(F.col("pair.first").alias("first_word"), F.col("pair.second").alias("second_word"))
        .groupBy("first_word", "second_word").agg(F.count("*").alias("n_pair"))
    )
    firsts = counts.groupBy("first_word").agg(F.sum("n_pair").alias("_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("n_pair").alias("_second"))
    lift = F.col("n_pair").cast("double") * firsts.select(F.sum("_first")).scalar() / (F.col("_first").cast("double") * F.col("_second"))
    return (
        counts.where(F.col("n_pair") >= min_count)
        .join(firsts, "first_word").join(seconds, "second_word")
        .select("first_word", "second_word", "n_pair", lift.alias("lift"))
    )


REVIEW_PHRASES_SQL = f"""
WITH w AS (
  SELECT regexp_extract_all(lower(review), '[a-zA-ZÀ-ỹ]+') AS w FROM hotel_reviews WHERE review <> ''
), p AS (
  SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM w WHERE len(w) > 1
), c AS (
  SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS n_pair FROM p GROUP BY ALL
), t AS (
  SELECT *, sum(n_pair) OVER (PARTITION BY first_word) AS f, sum(n_pair) OVER (PARTITION BY second_word) AS s,
         sum(n_pair) OVER () AS n FROM c
)
SELECT first_word, second_word, n_pair, CAST(n_pair AS DOUBLE) * n / (CAST(f AS DOUBLE) * s) AS lift
FROM t WHERE n_pair >= {PHRASE_MIN_COUNT}
"""
