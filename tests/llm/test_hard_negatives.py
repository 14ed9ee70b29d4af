import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.llm import hard_negatives as hard


def by_hand(rows: dict[int, tuple[int, list[float]]], anchors: list[int], scale: int = 256) -> list[tuple]:
    width = max(len(v) for _, v in rows.values())
    whole = {i: np.array([math.floor(scale * x) for x in v] + [0] * (width - len(v))) for i, (_, v) in rows.items()}
    out = []
    for a in anchors:
        scores = sorted((-int(whole[a] @ whole[i]), i) for i in rows)
        positives = [(i, -s) for s, i in scores if i != a and rows[i][0] == rows[a][0]][:5]
        for p, high in positives:
            fit = [(i, -s) for s, i in scores if rows[i][0] != rows[a][0] and 30 * high <= -100 * s <= 90 * high][:10]
            out += [(a, p, n + 1, i, high, s) for n, (i, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("partitions", [1, 6])
def test_equals_brute_force(spark, monkeypatch, partitions):
    # Vectors made up for the test: clusters, a third of all rows equal, ties, and one label with a single row.
    draw = np.random.default_rng(partitions)
    centres = draw.standard_normal((6, 24))
    vectors = {i: (int(i % 4), (centres[i % 6] + 0.4 * draw.standard_normal(24)).round(2).tolist()) for i in range(400)}
    for i in range(0, 400, 3):
        vectors[i] = (i % 4, vectors[0][1])
    vectors[400] = (9, vectors[1][1])
    vectors[402] = (1, vectors[1][1][:7])
    vectors[404] = (2, [0.0] * 24)
    monkeypatch.setattr(hard, "LEAST_ROWS", 50)
    odd = [(500, None, [1.0]), (520, 1, None), (540, 1, [float("nan")]), (None, 1, [1.0]), (560, 1, [float("inf")]), (580, 1, [None]), (600, 1, [1e30])]
    table = spark.createDataFrame([(i, *v, "x") for i, v in vectors.items()] + [(*o, "x") for o in odd], "vec_id long, label int, embedding array<double>, id string")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = hard.hard_negatives(table.union(table), F.col("vec_id") % 20 == 0).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    expected = by_hand(vectors, list(range(0, 401, 20)))
    assert expected and sorted(map(tuple, got)) == expected


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.5]), (3, 2, [0.1])], "vec_id long, label int, embedding array<float>")
    assert [tuple(r) for r in hard.hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard.hard_negatives(table.limit(1), F.lit(True)).count() == 0
    assert hard.hard_negatives(table, F.lit(False)).count() == 0
