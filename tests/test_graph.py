# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablekit.operators.graph import _members, _shares, connected_components, hop_distances, pagerank


def graph(data):
    groups = defaultdict(set)
    for g, item in data:
        if item is not None:
            groups[g].add(item)
    adj = defaultdict(set)
    verts = set()
    for members in groups.values():
        verts |= members
        for a in members:
            adj[a] |= members - {a}
    return verts, adj


def make(spark, data):
    return spark.createDataFrame(data, "film string, actor string")


DATA = [("f1", "a"), ("f1", "b"), ("f2", "b"), ("f2", "c"), ("f3", "d"), ("f3", "e"), ("f4", "z"),
        ("f5", "c"), ("f5", "f"), ("f6", None), ("f6", "g"), ("f1", "a")]


def test_components(spark):
    got = {r["item"]: r["component"] for r in connected_components(make(spark, DATA), ["film"], "actor").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "f": "a", "d": "d", "e": "d", "z": "z", "g": "g"}


def test_components_random_against_brute_force(spark):
    rnd = random.Random(11)
    data = [(f"f{rnd.randrange(40)}", f"a{rnd.randrange(60):02d}") for _ in range(90)]
    verts, adj = graph(data)
    expected = {}
    for v in verts:
        if v in expected:
            continue
        seen, stack = {v}, [v]
        while stack:
            for y in adj[stack.pop()]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            expected[x] = min(seen)
    got = {r["item"]: r["component"] for r in connected_components(make(spark, data), ["film"], "actor").collect()}
    assert got == expected


def test_hops(spark):
    got = {r["item"]: r["hops"] for r in hop_distances(make(spark, DATA), ["film"], "actor", "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "f": 3}


def test_pagerank_matches_power_iteration(spark):
    verts, adj = graph(DATA)
    n = len(verts)
    r = {v: 1 / n for v in verts}
    for _ in range(500):
        dangling = sum(r[v] for v in verts if not adj[v])
        r = {v: 0.15 / n + 0.85 * (sum(r[u] / len(adj[u]) for u in adj[v]) + dangling / n) for v in verts}
    for limit in (100_000, 1):
        got = {x["item"]: x["rank"] for x in pagerank(make(spark, DATA), ["film"], "actor", tolerance=1e-10, max_degree_per_task=limit).collect()}
        assert set(got) == verts
        for v in verts:
            assert got[v] == pytest.approx(r[v], rel=1e-8)
        assert sum(got.values()) == pytest.approx(1.0)


def test_pagerank_rounds_keep_memberships_and_repeated_pairs_only(spark):
    data = [("f1", f"a{i:03d}") for i in range(200)] + [("f2", "a000"), ("f2", "a001")]
    members = _members(make(spark, data), ["film"], "actor")
    items = members.select("item").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    vertices, _, held = _shares(members, items, False, 2048, 100_000)
    assert {r["total"] for r in vertices.collect()} == {199}
    assert sum(links.count() for links in held) == 2 * len(data) + 2
    for links in held:
        links.unpersist()


def test_pagerank_fails_before_it_has_converged_and_leaves_no_cache(spark):
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    with pytest.raises(RuntimeError):
        pagerank(make(spark, DATA), ["film"], "actor", max_rounds=3)
    pagerank(make(spark, DATA), ["film"], "actor").collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached


@pytest.mark.parametrize("weighted", [False, True])
def test_pagerank_of_nothing_is_empty(spark, weighted):
    assert pagerank(make(spark, []), ["film"], "actor", weighted=weighted).collect() == []


def test_components_on_a_long_chain(spark):
    n = 120
    data = [(f"f{i:03d}", f"a{i:03d}") for i in range(n)] + [(f"f{i:03d}", f"a{i + 1:03d}") for i in range(n)]
    got = {r["item"]: r["component"] for r in connected_components(make(spark, data), ["film"], "actor", max_rounds=40).collect()}
    assert set(got.values()) == {"a000"} and len(got) == n + 1


def test_weighted_pagerank_counts_shared_films(spark):
    data = [("f1", "a"), ("f1", "b"), ("f2", "a"), ("f2", "b"), ("f2", "b"), ("f2", "c"), ("f4", "z")]
    weights = {("a", "b"): 2, ("b", "a"): 2, ("b", "c"): 1, ("c", "b"): 1, ("a", "c"): 1, ("c", "a"): 1}
    total = {"a": 3, "b": 3, "c": 2}
    r = dict.fromkeys("abcz", 0.25)
    for _ in range(200):
        r = {v: 0.15 / 4 + 0.85 * (sum(r[u] * w / total[u] for (u, x), w in weights.items() if x == v) + r["z"] / 4) for v in r}
    ranks = pagerank(make(spark, data), ["film"], "actor", tolerance=1e-7, max_degree_per_task=1, weighted=True)
    assert {x["item"]: x["rank"] for x in ranks.collect()} == pytest.approx(r, rel=1e-5)
