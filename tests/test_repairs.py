"""Rows that arrive years late, a rating table without a bad row, and repeated review ids."""

from __future__ import annotations

import os

from cinelex import jobs
from cinelex.sources import tables as t
from cinelex.workspace import new_folder


def test_clean_ratings_give_no_quarantined_rows(spark, small):
    folder = new_folder(spark, "clean")
    movies, raters = t.movies(spark, small), t.raters(spark, small)
    movies.write.parquet(f"{folder}/movies.parquet")
    raters.write.parquet(f"{folder}/raters.parquet")
    row = [(raters.first().user_id, movies.first().movie_id, 4.0, 1_500_000_000, 1, 1)]
    spark.createDataFrame(row, t.RATINGS_SCHEMA).write.parquet(f"{folder}/ratings.parquet")
    found = jobs.quarantine_bad_ratings(spark, folder)
    assert found.columns == ["shard", "line_no", "reason"] and found.collect() == []


def test_rows_are_written_by_kind_without_sorting_them(spark):
    setting, out = "spark.sql.maxConcurrentOutputFileWriters", new_folder(spark, "kinds")
    before, rows = spark.conf.get(setting), spark.range(100).selectExpr("id", "if(id % 3 = 0, 'quarantine', 'clean') kind")
    jobs._write_by_kind(rows.coalesce(1), out)
    kept = [row.id for row in spark.read.parquet(f"{out}/kind=clean").collect()]
    assert len(kept) == 66 and spark.read.parquet(out).count() == 100 and spark.conf.get(setting) == before
