"""Files the jobs leave behind: ordered report text, refusal to overwrite, stored tokens."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from cinelex.plans import reports as rep
from cinelex.plans import reviews as rv
from cinelex.sources import files
from cinelex.sources import tables as t
from cinelex.sources.text import write_tsv
from cinelex.workspace import new_folder
from conftest import rows_of_spark


def _text_lines(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    return lines


def test_movie_report_text_is_in_section_then_title_order(spark, medium):
    report = rep.movie_rating_report(t.ratings(spark, medium), t.movies(spark, medium))
    out = new_folder(spark, "movie_report")
    rep.write_report(report, out, ["section", "title"])
    lines = _text_lines(out)
    rows = sorted(report.collect(), key=lambda r: (r.section, r.title.encode("utf-8")))
    assert lines == [r.line for r in rows]
    assert lines[-1].endswith("ratings.\t")
    assert "\tAverage rating: " in lines[0]


def test_reports_never_overwrite(spark, small):
    report = rep.genre_rating_report(t.ratings(spark, small), t.movies(spark, small))
    out = new_folder(spark, "genre_report")
    rep.write_report(report, out, ["genre"])
    with pytest.raises(AnalysisException):
        rep.write_report(report, out, ["genre"])


def test_stored_tokens_read_back_equal(spark, odd):
    tokens = rv.review_tokens(t.hotel_reviews(spark, odd), t.stopwords(spark, odd))
    out = new_folder(spark, "tokens")
    write_tsv(tokens, out)
    assert rows_of_spark(files.scan_tokens(spark, out)) == rows_of_spark(tokens)
