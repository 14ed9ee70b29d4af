import random

from pyspark.sql import functions as F

from gustline.operators.graph import connected_components
from gustline.operators.sequence import running_max_before, with_previous


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(p, o, rnd.randint(0, 1000)) for p in range(3) for o in range(300)]
    df = spark.createDataFrame(rows, "p int, o long, v int")
    out = running_max_before(df, ["p"], "o", "v", F.floor(F.col("o") / 17)).collect()
    got = {(r["p"], r["o"]): r["max_earlier"] for r in out}
    for p in range(3):
        best = None
        for o in range(300):
            assert got[(p, o)] == best, (p, o)
            v = rows[p * 300 + o][2]
            best = v if best is None else max(best, v)


def test_with_previous_across_buckets_and_null_keys(spark):
    rnd = random.Random(3)
    rows = []
    for key in ["a", "b", None]:
        for t in sorted(rnd.sample(range(1000), 60)):
            rows.append((key, t, f"{key}-{t}"))
    df = spark.createDataFrame(rows, "k string, t int, v string")
    bucketed = with_previous(df, ["k"], ["t"], ["v"], bucket=F.floor(F.col("t") / 50)).collect()
    plain = with_previous(df, ["k"], ["t"], ["v"]).collect()
    expect = {}
    for key in ["a", "b", None]:
        prev = None
        for k, t, v in rows:
            if k == key:
                expect[(k, t)] = prev
                prev = v
    assert {(r["k"], r["t"]): r["prev_v"] for r in bucketed} == expect
    assert {(r["k"], r["t"]): r["prev_v"] for r in plain} == expect


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in edges:
        find(node)
        by_link.setdefault(link, []).append(node)
    for nodes in by_link.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"c{i:03d}" for i in range(80)]
    edges = [(rnd.choice(nodes), f"l{rnd.randint(0, 60)}") for _ in range(120)]
    edges += [("lonely", "l-none")]
    got = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(edges, "node string, link string")).collect()}
    assert got == _components(edges)


def test_components_of_a_long_chain(spark):
    edges = [(f"n{i:04d}", f"l{i}") for i in range(400)] + [(f"n{i + 1:04d}", f"l{i}") for i in range(400)]
    rows = connected_components(spark.createDataFrame(edges, "node string, link string")).collect()
    assert len(rows) == 401 and {r["label"] for r in rows} == {"n0000"}
