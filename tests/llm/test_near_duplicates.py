import random
import re

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from gustline.llm import near_duplicates as module
from gustline.llm.near_duplicates import near_duplicates, sketch
from gustline.llm.skew import possible_rows
from gustline.llm.words import word_hashes


def brute_force(rows, size, percent):
    """Components by comparing all pairs of true word shingles."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def made_up_rows():
    """Texts invented for the test: chains of edits, a passage that many share, copies, and odd ones."""
    draw = random.Random(2)
    text = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    rows, passage = [], text(60)
    for _ in range(25):
        words = text(draw.randrange(20, 200))
        for _ in range(draw.randrange(1, 12)):
            rows.append(" ".join(words))
            for _ in range(draw.randrange(0, 4)):
                words = list(words)
                words[draw.randrange(len(words))] = f"x{draw.randrange(9999)}"
    rows += [" ".join(text(30) + passage + text(draw.randrange(30))) for _ in range(60)]
    rows += ["same text here again"] * 40 + ["SAME  text\there again", "one", "One", "two words", "", None, None, " \n ", "é É"]
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80), (2, 50)])
def test_components_match_brute_force(spark, size, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class string").repartition(4)
    got = near_duplicates(docs, size, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, size, percent)


def test_crowded_buckets(spark, monkeypatch):
    """Many texts just short of the limit, and some links between them, with no bucket small enough for pairs."""
    monkeypatch.setattr(module, "SMALL_BUCKET", 2)
    draw = random.Random(8)
    base, rows = [f"w{i}" for i in range(120)], []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(120), 4):
            words[at] = f"x{draw.randrange(9999)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, 3, 82).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 3, 82)


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    """One bucket of many sets: no task gets them all, and every similar pair is linked."""
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 500, raising=False)
    sets = [np.array([*range(80), *range(1000 + i // 2 * 20, 1020 + i // 2 * 20)], np.uint64) for i in range(40)]
    rows = [("b", 4000, bytes([i]), bytes([i]), s.tobytes()) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "bucket string, volume long, class binary, root binary, shingles binary")
    apply, sizes = GroupedData.applyInArrow, []

    def counted(groups, function, schema):
        sizes.extend(r["count"] for r in groups.count().collect())
        return apply(groups, function, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    links = module._linked_within(members, 90).collect()
    assert max(sizes) < 40
    assert {frozenset((r.a[0], r.b[0])) for r in links} == {frozenset((i, i + 1)) for i in range(0, 40, 2)}


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (1, "u v w x y z"), (2, "u v w x y z"), (None, "q r s t u v")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.component_id, r.group_size) for r in near_duplicates(docs).collect()) == [("1", 1, 2), ("1", 1, 2), ("1", 1, 2), ("2", 1, 2), ("None", None, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(1)
    for size in (1, 2, 30, 2000):
        both = draw.integers(0, 1 << 63, 3 * size, dtype=np.uint64)
        agree = np.mean([(sketch(both[: 2 * size] + np.uint64(k), 128) == sketch(both[size:] + np.uint64(k), 128)).mean() for k in range(40)])
        assert abs(agree - 1 / 3) < (0.3 if size < 3 else 0.05)
        assert len(sketch(both, 128)) == 128


def test_word_hashes_follow_words():
    hashes, counts = word_hashes(["A b\x0bA", "", "a\xa0b", "b a "])
    assert counts.tolist() == [3, 0, 1, 2]
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 3


def test_rows_that_no_key_names_stay_out_of_joins(spark, tmp_path):
    spark.range(0, 60000, 3).selectExpr("xxhash64(id) AS key").write.parquet(str(tmp_path / "keys"))
    keys, rows = spark.read.parquet(str(tmp_path / "keys")), spark.range(60000).selectExpr("id", "id AS place")
    marked = possible_rows(rows, F.xxhash64("id"), keys)
    assert marked.columns == ["id", "place", "possible"]
    assert marked.where("id % 3 = 0 AND possible").count() == 20000
    assert 0 < marked.where("id % 3 != 0 AND possible").count() < 4000
    assert possible_rows(rows, F.xxhash64("id"), keys.limit(0)).where("possible").count() == 0
