"""Original text files end to end, with hand-made lines for each rule of the formats.

Every file here is made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cinelex.plans import lookups
from cinelex.plans import ratings as r
from cinelex.plans import reports as rep
from cinelex.plans import reviews as rv
from cinelex.sources import files
from cinelex.sources.text import read_lines, read_tsv, write_tsv


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="cinelex-files-")


def test_rating_files_to_report(spark, folder):
    movies = _write(folder, "movies.txt", [
        "7, Old Name (1990), Drama|War",
        "8, Up, Away (1990), Drama",
        "9, Twin (2000), Comedy",
        "10, Twin (2000), Comedy",
        "7, New Name (1990), Drama|War||War|",
        "11",
    ])
    ratings_1 = _write(folder, "ratings_1.txt", [
        "1, 7, 4.5, 100",
        "2, 007, 1.0, 100",
        "3, 9, 2.0, 100",
        "1, 8",
    ])
    ratings_2 = _write(folder, "ratings_2.txt", [
        "1, 7, 4.5, 100",
        "4, 7, 4.0, 101",
        "5, 10, 4.0, 102",
        "6, 9, abc, 103",
    ])
    scanned = files.scan_ratings(spark, [ratings_1, ratings_2])
    assert [(x.shard, x.reason) for x in scanned.where("reason IS NOT NULL").collect()] == [
        (2, "malformed_rating")
    ]
    ratings = files.good_rows(scanned)
    movie_rows = files.scan_movies(spark, movies)

    summary = {x.title: (x.avg_rating, x.n_ratings)
               for x in r.movie_rating_summary(ratings, movie_rows).collect()}
    # The later line renames movie 7; '007' is another id; equal titles merge;
    # the same line in both files counts twice.
    assert summary == {"New Name (1990)": (13.0 / 3, 3), "Twin (2000)": (3.0, 2)}

    genres = {x.genre: x.n_ratings for x in r.genre_rating_summary(ratings, movie_rows).collect()}
    assert genres == {"Drama": 3, "War": 6, "Comedy": 2}

    lines = sorted(x.line for x in rep.movie_rating_report(ratings, movie_rows).collect())
    assert lines == [
        "New Name (1990)\tAverage rating: 4.3 (Total ratings: 3)",
        "Twin (2000)\tAverage rating: 3.0 (Total ratings: 2)",
    ]


def test_best_title_needs_five_ratings_and_smallest_title_wins_ties(spark, folder):
    movies = _write(folder, "movies.txt", ["1, A, X", "2, B, X", "3, C, X"])
    lines = [f"{u}, 1, 4.0, 0" for u in range(5)] + [f"{u}, 2, 4.0, 0" for u in range(5)]
    lines += [f"{u}, 3, 5.0, 0" for u in range(4)]
    ratings = files.good_rows(files.scan_ratings(spark, [_write(folder, "r.txt", lines)]))
    best = r.top_rated_movie(ratings, files.scan_movies(spark, movies)).collect()
    assert [(b.title, b.avg_rating, b.n_ratings) for b in best] == [("A", 4.0, 5)]
    report = rep.movie_rating_report(ratings, files.scan_movies(spark, movies))
    closing = [x.line for x in report.where("section = 2").collect()]
    assert closing == [
        "A is the highest rated movie with an average rating of 4.0 among movies with at least 5 ratings.\t"
    ]


def test_no_best_title_when_all_means_are_zero(spark, folder):
    movies = _write(folder, "movies.txt", ["1, Z, X"])
    ratings = files.good_rows(files.scan_ratings(
        spark, [_write(folder, "r.txt", [f"{u}, 1, 0.0, 0" for u in range(5)])]
    ))
    assert r.top_rated_movie(ratings, files.scan_movies(spark, movies)).count() == 0


def test_gender_and_age_rules(spark, folder):
    movies = _write(folder, "movies.txt", ["1, Only Lower m, X", "2, Only X, X", "3, Bands, X"])
    users = _write(folder, "users.txt", [
        "1, m, 30, 0, 00000", "2, X, 30, 0, 00000",
        "10, M, -1, 0, 0", "11, M, 18, 0, 0", "12, M, 19, 0, 0", "13, F, 35, 0, 0",
        "14, F, 36, 0, 0", "15, F, 50, 0, 0", "16, F, 51, 0, 0", "17, F",
        "18, F, forty, 0, 0",
    ])
    lines = ["1, 1, 4.0, 0", "2, 2, 3.0, 0"]
    lines += [f"{u}, 3, {float(u - 9)}, 0" for u in range(10, 19)]
    ratings = files.good_rows(files.scan_ratings(spark, [_write(folder, "r.txt", lines)]))
    people = files.good_rows(files.scan_users(spark, users))
    movie_rows = files.scan_movies(spark, movies)

    gender = {x.title: (x.male_avg, x.female_avg)
              for x in r.rating_by_gender(ratings, movie_rows, people).collect()}
    assert gender["Only Lower m"] == (4.0, 0.0)
    assert gender["Only X"] == (0.0, 0.0)

    bands = {x.title: (x.avg_0_18, x.avg_18_35, x.avg_35_50, x.avg_50_plus)
             for x in r.rating_by_age_group(ratings, movie_rows, people).collect()}
    # -1 and 18 -> 0-18 (1, 2); 19 and 35 -> 18-35 (3, 4); 36, 50 -> 35-50 (5, 6); 51 -> 50+ (7);
    # user 17 has no age and user 18 a malformed one: neither counts.
    assert bands["Bands"] == (1.5, 3.5, 5.5, 7.0)
    line = [x.line for x in rep.age_group_rating_report(ratings, movie_rows, people).collect()
            if x.title == "Only X"]
    assert line == ["Only X\t0-18: NA  18-35: 3.00  35-50: NA  50+: NA"]


def test_half_up_rounding(spark, folder):
    movies = _write(folder, "movies.txt", ["1, Quarter, G", "2, Many, H"])
    lines = ["1, 1, 4.5, 0", "2, 1, 4.0, 0"]
    # 20 ratings summing to 43.5: mean 2.175 prints as 2.18.
    lines += [f"{u}, 2, {v}, 0" for u, v in enumerate([2.5] * 7 + [2.0] * 13, start=10)]
    ratings = files.good_rows(files.scan_ratings(spark, [_write(folder, "r.txt", lines)]))
    movie_rows = files.scan_movies(spark, movies)
    body = {x.title: x.line for x in rep.movie_rating_report(ratings, movie_rows).collect()}
    assert body["Quarter"].endswith("Average rating: 4.3 (Total ratings: 2)")
    genre = {x.genre: x.line for x in rep.genre_rating_report(ratings, movie_rows).collect()}
    assert genre["H"] == "H\tAvg: 2.18, Count: 20"


def test_review_file_and_stop_words(spark, folder):
    reviews = _write(folder, "reviews.csv", [
        "1;PHÒNG Đẹp, 10/10! wi-fi a×b 中文;C1;ROOMS;positive",
        '2;"a;b";C;D;positive',
        "3;a b b c d;C1;HOTEL;negative",
        "4;;C2;HOTEL;positive",
        "5;12345;C2;HOTEL;positive",
        "x;just text;C3;HOTEL;positive",
    ])
    stop = _write(folder, "stopwords.txt", ["a", "a", "c d", "Đẹp"])
    rows = files.scan_reviews(spark, reviews)
    assert {x.id: (x.review, x.category) for x in rows.where("id = 2").collect()} == {2: ('"a', 'b"')}
    tokens = rv.review_tokens(rows, files.scan_stopwords(spark, stop))
    words = sorted((t.word, t.category) for t in tokens.where("category = 'C1'").collect())
    assert words == sorted([
        ("phòng", "C1"), ("đẹp", "C1"), ("wi", "C1"), ("fi", "C1"), ("a×b", "C1"),
        ("b", "C1"), ("b", "C1"), ("c", "C1"), ("d", "C1"),
    ])
    counts = {x.category: x["count"] for x in rv.reviews_by_label(rows, "category").collect()}
    # Line 2's quoted ';' shifts its fields; the empty and digits-only reviews
    # still count; the row whose id is not a number forms a group of 0.
    assert counts == {"C1": 2, 'b"': 1, "C2": 2, "C3": 0}


def test_tsv_round_trip_keeps_nulls(spark, folder):
    df = spark.createDataFrame([("a", None, "c", "d"), ("e", "f", None, None)],
                               "word string, category string, aspect string, sentiment string")
    out = os.path.join(folder, "tokens")
    write_tsv(df, out)
    assert sorted(x.value for x in spark.read.text(out).collect()) == ["a\t\tc\td", "e\tf\t\t"]
    back = read_tsv(spark, out, "word string, category string, aspect string, sentiment string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_read_lines_keeps_file_order_across_splits(spark, folder):
    path = _write(folder, "big.txt", [f"line {i}" for i in range(50_000)])
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        df = read_lines(spark, path)
        assert df.rdd.getNumPartitions() > 1
        lines = df.orderBy("line_no").collect()
    finally:
        spark.conf.set(key, before)
    assert [x.line for x in lines] == [f"line {i}" for i in range(50_000)]


def test_later_line_wins_across_splits(spark, folder):
    lines = [f"{i}, Title {i} (2000), Drama" for i in range(30_000)]
    lines[10] = "7, Early Name (1990), Drama"
    lines[29_000] = "7, Late Name (1990), Drama"
    path = _write(folder, "movies_big.txt", lines)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        movies = files.scan_movies(spark, path)
        assert movies.rdd.getNumPartitions() > 1
        current = {r.movie_id: r.title for r in lookups.current_movies(movies).where("movie_id = '7'").collect()}
    finally:
        spark.conf.set(key, before)
    assert current == {"7": "Late Name (1990)"}


def test_strict_scan_fails_on_a_malformed_rating(spark, folder):
    path = _write(folder, "r.txt", ["1, 7, 4.0, 0", "1, 8, abc, 0"])
    lenient = files.scan_ratings(spark, [path])
    assert files.good_rows(lenient).count() == 1
    strict = files.scan_ratings(spark, [path], fail_on_malformed=True)
    with pytest.raises(Exception, match="malformed rating line"):
        strict.select("user_id").collect()
    clean = files.scan_ratings(spark, [_write(folder, "ok.txt", ["1, 7, 4.0, 0"])], fail_on_malformed=True)
    assert clean.count() == 1
