"""The filter audit against running the filters one after another, on invented rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from cinelex.llm import filter_audit


def test_merges_equal_sets():
    draw = random.Random(1)
    for _ in range(2000):
        lists = [sorted(draw.sample(range(60), draw.choice([0, 1, 5, 40]))) for _ in range(draw.randint(1, 5))]
        assert filter_audit.union(lists) == sorted(set().union(*lists))
        a, b = lists[0], lists[-1]
        assert filter_audit.difference(a, b) == sorted(set(a) - set(b))


def run_in_order(rows, filters):
    """What the audit should say, by dropping rows filter by filter."""
    out, removed_by = {}, Counter()
    for part in {row["part"] or "" for row in rows}:
        some = [row for row in rows if (row["part"] or "") == part]
        for order in permutations(filters):
            left = some
            for step, letter in enumerate(order, 1):
                gone = [row for row in left if row[letter]]
                left = [row for row in left if not row[letter]]
                removed_by[part, letter] += len(gone)
                out[part, "".join(order), step] = {
                    "kept": len(left), "removed": len(gone), "redundant": sum(bool(row[letter]) for row in some) - len(gone),
                    "unique_fails": sum(bool(row[letter]) and not any(row[f] for f in filters if f != letter) for row in some),
                    "good_lost": sum(bool(row["good"]) for row in gone), "toxic_lost": sum(bool(row["toxic"]) for row in gone),
                }
    for (part, order, step), row in out.items():
        row["shapley"] = removed_by[part, order[step - 1]]
    return out


def test_audit_equals_running_the_filters(spark):
    draw = random.Random(2)
    names = ["x", "y", "z", "good", "toxic"]
    rows = [
        {"doc_id": draw.choice([None, *range(150)]), "part": draw.choice(["a", "a", "a", "b", "", None]), "kept": "clashes"}
        | {name: draw.choice([True, False, False, None]) for name in names}
        for _ in range(400)
    ]
    schema = "doc_id long, part string, kept string, " + ", ".join(f"{name} boolean" for name in names)
    table = spark.createDataFrame(rows, schema).repartition(5)
    found = {(r.part, r.filter_order, r.step): r.asDict() for r in filter_audit.audit(table, "xyz", "good", "toxic").collect()}
    expected = run_in_order(rows, "xyz")
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert {name: found[key][name] for name in values} == values, key
    assert filter_audit.audit(table.limit(0), "xyz", "good", "toxic").count() == 0


def test_text_failures(spark):
    many = " ".join(f"w{i}" for i in range(100))
    texts = {
        1: many, 2: many + " w0", 3: many, 4: "few words", 5: None, 6: "", 7: "SHOUTED text of some words", 8: many + " #",
        9: " ".join(["same"] * 21 + [f"v{i}" for i in range(79)]), 10: " ".join(["same"] * 20 + [f"v{i}" for i in range(80)]), 11: "é" * 9 + "E", 12: "é" * 8 + "E",
    }
    rows = [(i, text, "aa", "clashes") for i, text in texts.items()] + [(None, many, None, "clashes")]
    found = filter_audit.text_failures(spark.createDataFrame(rows, "doc_id long, text string, lang string, key string")).collect()
    fails = {row.doc_id: "".join(c for c in "ABCDE" if row[c]) for row in found}
    assert fails == {1: "", 2: "", 3: "E", 4: "A", 5: "A", 6: "AE", 7: "AC", 8: "D", 9: "", 10: "", 11: "A", 12: "AC", None: ""}


def test_labels_may_be_missing_or_repeated(spark):
    documents = spark.createDataFrame([(1, "a b", "aa"), (2, "a b", "aa"), (3, "c", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(2, 1, None), (2, 0, 1), (9, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_texts(documents, labels).collect()}
    assert len(found) == 2 * 120 * 5
    first = found["aa", "EABCD", 1]
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost, first.unique_fails) == (1, 1, 1, 1, 0)


@pytest.mark.parametrize("target, place", [(0, 2), (5, 2), (6, 3), (40, 9), (41, 10)])
def test_gallop(target, place):
    assert filter_audit.gallop([0, 1, 5, 6, 7, 8, 9, 10, 30, 40], 2, target) == place
