import hashlib
import re

from gustline.llm.exact_dedup import DigestIndex, deduplicate, drop_copies

# Rows made up for the test: nulls, empty texts, copies that differ in white space, and a repeated row.
ROWS = [(1, "a b", "x"), (2, "ab ", "x"), (3, "a  b", "x"), (4, None, "x"), (5, "", "x"), (6, " ", None), (7, "c", "x"), (7, "c", "x"), (None, "d", "x"), (None, "d ", "y"), (8, "e" * 300_000, "x")]
SCHEMA = "doc_id long, text string, digest string"


def expected(rows):
    groups = {}
    for i, (doc, text, _) in enumerate(rows):
        key = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).digest()
        groups.setdefault(key, []).append((-len(text or ""), doc is None, doc or 0, i))
    out = []
    for key, members in groups.items():
        first = min(members)
        out += [(rows[i][0], bytes(key), rows[first[3]][0], len(members), i == first[3]) for *_, i in members]
    return sorted(out, key=str)


def test_matches_brute_force(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = deduplicate(docs, DigestIndex(spark, str(tmp_path / "index"))).collect()
    assert sorted(((r[0], bytes(r[1]), *r[3:]) for r in got), key=str) == expected(ROWS)


def test_later_batches_meet_the_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"))
    first = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_copies(first, index)
    assert kept.columns == first.columns and kept.count() == 6
    again = deduplicate(spark.createDataFrame([(20, "a\nb", ""), (21, "new", "")], SCHEMA), index)
    assert {(r.doc_id, r.keep_id, r.kept) for r in again.collect()} == {(20, 3, False), (21, 21, True)}
    assert index.entries().count() == 7


def test_empty_batch(spark, tmp_path):
    assert deduplicate(spark.createDataFrame([], SCHEMA), DigestIndex(spark, str(tmp_path / "index"))).count() == 0


def test_the_index_keeps_its_buckets_in_later_sessions(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)], "doc_id long, text string")
    assert deduplicate(docs, DigestIndex(spark, str(tmp_path / "index"), buckets=4)).where("kept").count() == 500
    # A later session knows no tables, and may have other settings.
    spark.sql(f"DROP TABLE {DigestIndex(spark, str(tmp_path / 'index')).name}")
    later = DigestIndex(spark, str(tmp_path / "index"), buckets=8)
    assert later.buckets == 4 and deduplicate(docs, later).where("kept").count() == 0


def test_a_batch_run_again_gets_the_same_answer(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"))
    docs = spark.createDataFrame(ROWS, SCHEMA)
    first = sorted(map(str, drop_copies(docs, index, "monday").collect()))
    assert sorted(map(str, drop_copies(docs.repartition(5), index, "monday").collect())) == first != []
    assert drop_copies(docs, index, "tuesday").count() == 0


def test_clashing_names_and_repeated_ids(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b c", 5, "k", "o"), (1, "abc", 6, "l", "p"), (2, "z", 7, "m", "q")], "doc_id long, text string, _id int, _key string, own_id string")
    kept = drop_copies(docs, DigestIndex(spark, str(tmp_path / "index"))).orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(1, "a b c", 5, "k", "o"), (2, "z", 7, "m", "q")]


def test_texts_that_stay_do_not_move(spark, tmp_path, monkeypatch):
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat('text ', id % 1980) AS text")
    join, moved = type(docs).join, []

    def counted(left, right, on=None, how=None):
        if how == "left_semi":
            moved.append(left.count())
        return join(left, right, on, how)

    monkeypatch.setattr(type(docs), "join", counted)
    kept = drop_copies(docs, DigestIndex(spark, str(tmp_path / "index")))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(1980))
    assert 20 <= sum(moved) < 400
