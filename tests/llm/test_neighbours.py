import numpy as np

from gustline.llm import neighbours


def test_equals_brute_force(spark):
    # Vectors made up for the test, with repeated and unusable ones.
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((300, 8)).round(2)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (320, [0.0] * 8), (340, [float("nan")] * 8), (360, [None] + [1.0] * 7), (380, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 300, 20))
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:20]
        assert [(rank, i) for rank, i, _ in sorted(found)] == [(n + 1, i) for n, i in enumerate(best)]
        assert np.allclose([s for *_, s in sorted(found)], scores[best])
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
    assert neighbours.nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2
    assert neighbours.nearest(table.where("vec_id = 0"), table.where("vec_id = 0")).count() == 0


def test_finds_nearly_all_over_several_shards(spark, monkeypatch):
    # Made up for the test: tight clusters of unequal size, lengths that differ, and one vector that a third of all rows share.
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    vectors = centres[draw.integers(0, 40, 3000) ** 2 // 40] + 0.1 * draw.standard_normal((3000, 16))
    vectors[::3] = vectors[0]
    monkeypatch.setattr(neighbours, "SHARD", 700)
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, point string").repartition(5)
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 20))
    common = 0
    for query, found in got.items():
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(3000) if i != query), key=lambda i: (-scores[i].round(9), i))[:20]
        assert [rank for rank, *_ in sorted(found)] == list(range(1, 21))
        assert np.allclose([s for *_, s in sorted(found)], [scores[i] for _, i, _ in sorted(found)])
        common += len(set(best) & {i for _, i, _ in found})
    assert common >= 0.95 * 20 * len(got)


def test_queries_meet_every_shard_without_a_broadcast(spark):
    blocks = spark.createDataFrame([(bytes([i]), b"q") for i in range(5)], "query_ids binary, queries binary")
    index = spark.createDataFrame([(i, bytes([i]), b"v", b"g") for i in range(40)], "shard int, ids binary, vectors binary, graph binary")
    pairs = neighbours._pairs(blocks, index)
    assert sorted((r.query_ids[0], r.ids[0]) for r in pairs.collect()) == [(i, j) for i in range(5) for j in range(40)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
