"""Groups of titles: planted ones are found, and modularity keeps up with greedy merging."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cinelex.plans import communities, taste
from cinelex.sources import tables as t


def modularity(links: list[tuple], group: dict) -> float:
    whole = sum(w for *_, w in links)
    inside, touching = defaultdict(float), defaultdict(float)
    for a, b, w in links:
        inside[group[a]] += w * (group[a] == group[b])
        touching[group[a]] += w
        touching[group[b]] += w
    return sum(inside[g] / whole - (touching[g] / (2 * whole)) ** 2 for g in touching)


def greedy(links: list[tuple]) -> dict:
    """Merge the two groups whose merger raises modularity most, until none does."""
    whole = sum(w for *_, w in links)
    near, degree = defaultdict(lambda: defaultdict(float)), defaultdict(float)
    for a, b, w in links:
        near[a][b] += w
        near[b][a] += w
        degree[a] += w
        degree[b] += w
    group = {n: n for n in degree}
    while True:
        gain, a, b = max((w - degree[a] * degree[b] / (2 * whole), a, b) for a in near for b, w in near[a].items()) if any(near.values()) else (0, 0, 0)
        if gain <= 1e-12:
            return group
        for c, w in near.pop(b).items():
            near[c].pop(b)
            if c != a:
                near[a][c] += w
                near[c][a] += w
        degree[a] += degree.pop(b)
        group = {n: a if g == b else g for n, g in group.items()}


def check(links: list[tuple], group: dict) -> None:
    assert set(group) == {n for a, b, _ in links for n in (a, b)}
    parts = defaultdict(set)
    for node, name in group.items():
        parts[name].add(node)
    near = defaultdict(set)
    for a, b, _ in links:
        near[a].add(b)
        near[b].add(a)
    for name, nodes in parts.items():
        assert name == min(nodes)
        met, todo = {name}, [name]
        while todo:
            new = near[todo.pop()] & nodes - met
            met |= new
            todo += new
        assert met == nodes
    assert modularity(links, group) >= 0.9 * modularity(links, greedy(links))


def test_planted_groups_are_found(spark):
    draw = random.Random(7)
    links = {}
    for a in range(60):
        for b in range(a + 1, 60):
            if draw.random() < (0.7 if a % 4 == b % 4 else 0.01):
                links[a, b] = draw.choice([0.25, 0.5])
    links |= {(100, b): 0.5 for b in range(101, 115)}  # a star
    rows = [(a, b, w) for (a, b), w in links.items()]
    frame = spark.createDataFrame(rows, "a long, b long, weight double")
    found = {r.node: r.community for r in communities.communities(frame).collect()}
    check(rows, found)
    assert all(found[n] == n % 4 for n in range(60))
    again = communities.communities(frame.orderBy("b", "weight").repartition(5))
    assert {r.node: r.community for r in again.collect()} == found
    assert communities.communities(frame.limit(0)).isEmpty()


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_title_communities(spark, request, scale):
    folder = request.getfixturevalue(scale)
    similar = taste.similar_movies(t.ratings(spark, folder), t.movies(spark, folder)).cache()
    links = [tuple(r) for r in communities.title_links(similar).collect()]
    check(links, {r.title: r.community for r in communities.title_communities(similar).collect()})
