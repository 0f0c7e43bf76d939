"""Review search against a full scan in SQL, and spelling pairs against every pair of titles."""

from __future__ import annotations

import random

from cinelex import jobs
from cinelex.plans import spelling


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def pairs(titles):
    """All pairs within two edits that hold the same digits, by comparing each with each."""
    digits = {title: [c for c in title if c in "0123456789"] for title in titles}
    near = {(a, b): distance(a.lower(), b.lower()) for a in titles for b in titles if a < b and abs(len(a) - len(b)) < 5 and digits[a] == digits[b]}
    return {(*pair, edits) for pair, edits in near.items() if edits <= 2}


def test_misspelt_titles(spark, medium, odd):
    for folder in (medium, odd):
        titles = {row.title for row in jobs.upsert_movies(spark, folder).collect() if row.title is not None}
        assert {tuple(row) for row in jobs.misspelt_titles(spark, folder).collect()} == pairs(titles)


def test_misspelt_titles_of_all_kinds(spark):
    draw = random.Random(8)
    titles = {"", "a", "B", "7", "((", "a b c", "abc", "ABC", "Amélie (2001)", "Amelie (2001)", "Amelie (2002)", "x" * 300 + " 1", "x" * 299 + "y 1", "漢字", "漢"}
    titles |= {"".join(draw.choices("aAbé 1(-", k=draw.randint(1, 6))) for _ in range(150)}
    found = spelling.misspelt_titles(spark.createDataFrame([(title,) for title in [*titles, None, "a"]], "title string")).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == pairs(titles)


def test_title_distances_are_not_worked_out_in_the_join(spark):
    found = spelling.misspelt_titles(spark.createDataFrame([("Amelie",), ("Amélie",)], "title string"))
    assert found.count() == 1 and "Join" not in found._jdf.queryExecution().executedPlan().toString()
