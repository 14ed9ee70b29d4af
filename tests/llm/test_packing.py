import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from gustline.llm.packing import pack, plan, slots

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_plan(counts, capacity, slack):
    groups = plan(counts, capacity)
    used = np.zeros_like(counts)
    for times, entries in groups:
        assert times > 0 and sum(n * k for n, k in entries) <= capacity
        for n, k in entries:
            used[n] += times * k
    assert (used == counts).all()
    least = -(-int((counts * np.arange(len(counts))).sum()) // capacity)
    assert sum(times for times, _ in groups) <= least * (1 + slack) + 2
    return groups


def test_plans_use_every_piece_and_little_space():
    draw = np.random.default_rng(3)
    many = np.bincount(np.minimum(draw.lognormal(6.5, 1.1, 60_000).astype(int) + 1, 4096), minlength=4097)
    check_plan(many, 4096, 0.01)
    check_plan(np.bincount([5, 5, 5, 7, 10], minlength=11), 10, 0.5)
    check_plan(np.bincount([1] * 9, minlength=5), 4, 0)
    assert slots(plan(np.zeros(11, np.int64), 10))["rank"].size == 0


def test_documents_are_placed_whole_and_gapless(spark):
    # Rows made up for the test: null, empty, repeated and very long texts, and a column named like a result.
    texts = [None, "", "a b", "a b", "word " * 9000, *(f"some text {i} " * (i % 40) for i in range(300))]
    docs = spark.createDataFrame([(i if i != 3 else 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = pack(docs, WORDS, capacity=128).collect()
    own = Tokenizer.from_file(WORDS)
    expected = []
    for i, t in enumerate(texts):
        ids = np.array([*own.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(i if i != 3 else 2, n, at, len(ids[at : at + 128]), zlib.crc32(ids[at : at + 128].tobytes())) for n, at in enumerate(range(0, len(ids), 128))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= sum(r.length for r in rows) / 128 * 1.03 + 1
    assert pack(docs.limit(0), WORDS).count() == 0
