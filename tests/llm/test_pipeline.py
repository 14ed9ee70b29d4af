import os
import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_them(spark, tmp_path):
    # Rows made up for the test: an exact copy, a near copy, a private number and a null text.
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (2, text + " "), (3, text + " more"), (4, "call 078-05-1120"), (5, None), (5, None), (6, "other words")]
    spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [2, 4, 5, 6]
    assert os.environ["TOKENIZER_DIR"] and len({r.sequence_id for r in packed}) == 1


def test_toxic_texts_go_and_private_values_change(spark, tmp_path):
    # Invented words stand for insults; every third document has some, and most documents are labelled.
    draw = random.Random(3)
    rows = []
    for i in range(600):
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        if i % 3 == 0:
            words[draw.randrange(40)] = draw.choice(["grumpf", "snarg"])
            words[draw.randrange(40)] = "blorx"
        rows.append((i, " ".join([*words, f"mail me at person{i}@mail.example.com"]), i))
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(500)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, str(tmp_path))
    kept = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns
    assert len({i for i in kept if i % 3}) >= 390 and len({i for i in kept if i % 3 == 0}) <= 10
    for row in stages["private data"](spark, clean, str(tmp_path)).collect():
        before = rows[row.doc_id][1]
        assert f"person{row.doc_id}@" not in row.text and row.text.split()[:43] == before.split()[:43]
