"""All reports from text files in one run."""

from __future__ import annotations

import glob

import pytest
from pyspark.errors import AnalysisException

from cinelex.text_jobs import rating_reports_from_text, review_reports_from_text
from cinelex.workspace import new_folder


def test_reports_from_text_files(spark, tmp_path):
    # made-up lines: a later short line keeps the genres, a bad rating is put aside
    files = {
        "r1": "1, 7, 4.0, 10\n2, 7, 5.0, 11\n1, 7\n",
        "r2": "2, 7, abc, 12\n1, 7, 3.0, 13\n9, 8, 2.0, 14\n",
        "m": "7, Old Hill (1990), War|Drama\n7, New Hill (1990)\n",
        "u": "1, F, 17, 3, 12345\n2, M, 40, 3, 12345\n2, M, forty, 3, 12345\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    r1, r2, movies, users = (str(tmp_path / name) for name in files)
    out = new_folder(spark, "reports")
    found = {(r.report, r.section, r.name): r.line for r in rating_reports_from_text(spark, [r1, r2], movies, users, out).collect()}
    title = "New Hill (1990)"
    assert found == {
        ("movie", 1, title): f"{title}\tAverage rating: 4.0 (Total ratings: 3)",
        ("genre", 1, "War"): "War\tAvg: 4.00, Count: 3",
        ("genre", 1, "Drama"): "Drama\tAvg: 4.00, Count: 3",
        ("gender", 1, title): f"{title}\tMale: 5.00, Female: 3.50",
        ("age_group", 1, title): f"{title}\t0-18: 3.50  18-35: NA  35-50: 5.00  50+: NA",
    }
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/genre/part-*")))
    assert text.split("\n") == ["Drama\tAvg: 4.00, Count: 3", "War\tAvg: 4.00, Count: 3", ""]
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine/*").collect()].count("malformed_age") == 1
    with pytest.raises(AnalysisException):
        rating_reports_from_text(spark, [r1, r2], movies, users, out)


def test_review_results_from_text_files(spark, tmp_path):
    # made-up lines: no header or quoting, text with a semicolon spills into the labels, one line is short
    lines = ["1;The bed was soft, soft;COMFORT;ROOMS;positive", "2;bed; hard;QUALITY;negative", "x;soft bed;COMFORT;ROOMS;negative", "", "3;alone"]
    (tmp_path / "reviews.csv").write_text("\n".join(lines))
    (tmp_path / "stop.txt").write_text("the\nwas\n\nsoft bed\n")
    out = new_folder(spark, "results")
    found = {tuple(r) for r in review_reports_from_text(spark, str(tmp_path / "reviews.csv"), str(tmp_path / "stop.txt"), out).collect()}
    assert {r for r in found if r[0].startswith("reviews_by")} == {
        ("reviews_by_category", "COMFORT", None, None, 1), ("reviews_by_category", " hard", None, None, 1), ("reviews_by_category", None, None, None, 1),
        ("reviews_by_aspect", "ROOMS", None, None, 1), ("reviews_by_aspect", "QUALITY", None, None, 1), ("reviews_by_aspect", None, None, None, 1),
    }
    assert {r for r in found if r[1] == "COMFORT" and r[0] == "top_category_words"} == {
        ("top_category_words", "COMFORT", "soft", 1, 3), ("top_category_words", "COMFORT", "bed", 2, 2),
    }
    assert ("top_negative_aspects", "ROOMS", None, 1, 2) in found and not any(r[0] == "frequent_words" for r in found)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{out}/top_positive_words/part-*"))
    assert sorted(text.split("\n")) == ["", "COMFORT\t1\tsoft\t2", "COMFORT\t2\tbed\t1"]
    assert len(glob.glob(f"{out}/*")) == 10
