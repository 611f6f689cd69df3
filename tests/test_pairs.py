# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).
import itertools
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tablekit.operators.pairs import group_members, group_pairs, likely_members, pair_counts, top_pairs


def brute_force(data):
    groups = {}
    for g1, g2, item in data:
        if item is not None:
            groups.setdefault((g1, g2), set()).add(item)
    counts = Counter()
    for items in groups.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return dict(counts)


def as_dict(df):
    return {(r["item_a"], r["item_b"]): r["groups"] for r in df.collect()}


def test_pairs_match_brute_force_with_salting(spark):
    rnd = random.Random(3)
    data = [(f"t{rnd.randrange(5)}", rnd.choice([None, 1990, 1991]), rnd.choice([f"a{i}" for i in range(30)] + [None])) for _ in range(400)]
    df = spark.createDataFrame(data, "title string, year int, actor string")
    expected = brute_force(data)
    for limit in (2048, 7, 2):
        got = as_dict(pair_counts(df, ["title", "year"], "actor", max_group_items=limit))
        assert got == expected


def test_group_of_n_gives_n_choose_2_pairs(spark):
    n = 40
    df = spark.createDataFrame([("f", 2000, f"actor{i:02d}") for i in range(n)] * 2, "title string, year int, actor string")
    pairs = group_pairs(group_members(df, ["title", "year"], "actor"), max_group_items=8)
    assert pairs.count() == n * (n - 1) // 2
    assert pairs.where("item_a >= item_b").count() == 0


def test_top_pairs_build_few_pairs(spark):
    rnd = random.Random(5)
    # Twelve frequent actors and many who appear once or twice.
    data = [(f"f{f}", f % 3, f"star{rnd.randrange(12):02d}") for f in range(300) for _ in range(4)]
    data += [(f"f{rnd.randrange(300)}", None, f"extra{i // 2}") for i in range(3000)]
    df = spark.createDataFrame(data, "title string, year int, actor string")
    expected = sorted(((-n, a, b) for (a, b), n in brute_force(data).items()))
    for k in (3, 20):
        assert [(-r.groups, r.item_a, r.item_b) for r in top_pairs(df, ["title", "year"], "actor", k).collect()] == expected[:k]
    members = group_members(df, ["title", "year"], "actor")
    assert 10 * group_pairs(likely_members(members, 3)).count() < group_pairs(members).count()
    assert top_pairs(df.where("false"), ["title"], "actor", 3).collect() == []


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.sampled_from([None, 1]), st.sampled_from(["p", "q", "r", "s", None])), max_size=30))
def test_pairs_property(spark, data):
    df = spark.createDataFrame(data, "title string, year int, actor string")
    assert as_dict(pair_counts(df, ["title", "year"], "actor", max_group_items=2)) == brute_force(data)
