"""Pairs of numbers in groups, against a count over sets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from cinelex.operators import pairs


def test_pairs_are_counted_over_all_groups(spark, monkeypatch):
    draw = random.Random(4)
    whole = [draw.sample(range(50), draw.choice([0, 1, 2, 20])) for _ in range(200)]
    sides = [(draw.sample(range(25), 5), draw.sample(range(25, 50), 3)) for _ in range(50)]
    expected = Counter(pair for group in whole for pair in combinations(sorted(group), 2))
    expected.update((a, b) for some, others in sides for a in some for b in others)
    rows = [([2 * i for i in group], False) for group in whole]
    rows += [(draw.sample(members := [2 * i for i in some] + [2 * i + 1 for i in others], len(members)), True) for some, others in sides]
    groups = spark.createDataFrame(rows, "members array<long>, apart boolean")
    for at_once in (100, pairs.SORTED):
        monkeypatch.setattr(pairs, "SORTED", at_once)
        for least in (1, 20):
            found = [tuple(row) for row in pairs.pair_counts(groups, 50, 40_000, least).collect()]
            assert sorted(found) == sorted((a, b, n) for (a, b), n in expected.items() if n >= least)


def test_a_pair_takes_few_bytes():
    draw = random.Random(5)
    gaps = pairs.np.diff(pairs.np.array(sorted(draw.randrange(10**9) for _ in range(100_000))), prepend=0)
    packed = pairs._packed(gaps)
    assert len(packed) < 2.5 * len(gaps) and (pairs._unpacked(packed, len(gaps)) == gaps).all()
