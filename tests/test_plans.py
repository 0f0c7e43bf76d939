"""Physical plans keep the shape the jobs are designed for."""

from __future__ import annotations

import pytest

from cinelex import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    "movie_rating_summary", "top_rated_movie", "genre_rating_summary", "rating_by_gender",
    "rating_by_age_group", "genre_rating_by_gender", "top_movies_per_genre", "late_ratings",
    "word_frequencies", "top_category_words", "top_positive_words", "review_length_by_category",
    "duplicate_reviews", "stopword_hits", "ingest_movie_lines", "current_movies",
    "approx_distinct_raters_per_movie", "approx_movie_rating_median", "rated_with_titles",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian_product(spark, medium, name):
    plan = _plan(getattr(jobs, name)(spark, medium))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin", "MapInPandas"]:
        assert forbidden not in plan, (name, forbidden)


def test_stop_words_are_a_broadcast_anti_join(spark, medium):
    plan = _plan(jobs.word_frequencies(spark, medium))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, medium):
    plan = _plan(jobs.top_negative_words(spark, medium))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ratings_are_reduced_per_movie_before_the_title_join(spark, medium):
    plan = jobs.movie_rating_summary(spark, medium)._jdf.queryExecution().optimizedPlan().toString()
    # The aggregate on movie_id sits below the join with the movie lookup.
    join_at = plan.index("Join Inner")
    assert "Aggregate [movie_id" in plan[join_at:]


def test_parquet_scans_read_only_needed_columns(spark, medium):
    plan = _plan(jobs.reviews_by_category(spark, medium))
    assert "ReadSchema: struct<id:bigint,category:string>" in plan


def test_frequent_words_need_no_python_step(spark, medium):
    plan = _plan(jobs.approx_frequent_words(spark, medium))
    assert "approx_top_k" in plan
    assert "MapInPandas" not in plan and "Python" not in plan


def test_running_maximum_window_is_partitioned_by_block(spark, medium):
    plan = _plan(jobs.late_ratings(spark, medium))
    assert "Window" in plan and "_block" in plan
    assert "hashpartitioning(shard" in plan
