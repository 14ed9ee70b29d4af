import hashlib
import random
from collections import Counter

from gustline.llm import repeats as module
from gustline.llm.repeats import LENGTH, remove_repeats


def brute_force(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + LENGTH] for r in raw for i in range(len(r) - LENGTH + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - LENGTH + 1):
            if seen[r[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        kept = bytes(b for b, g in zip(r, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(r), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_matches_brute_force(spark):
    # Texts made up for the test: shared passages around the limit, copies, periodic and odd ones.
    draw = random.Random(3)
    text = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    passage = text(700)
    texts = [text(draw.randrange(300)) + passage[a : a + draw.randrange(150, 400)] + text(draw.randrange(300)) for a in range(0, 600, 20)]
    texts += [passage, passage, None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 400, "abc" * 300 + text(50), text(150) * 3, text(300)]
    texts += [t[:250] + text(3) + t[250:] for t in texts[:5]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)).collect()
    assert [tuple(r)[1:4] + (r.kept_sha256,) for r in sorted(got, key=lambda r: r.doc_id)] == brute_force(texts)


def test_short_periods_at_any_offset(spark):
    # Texts made up for the test: a run of one repeated pattern in each, between bytes that occur once.
    draw = random.Random(4)
    text = lambda n: "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(n // 3)) + "." * (n % 3)
    patterns = [chr(0x100 + i) for i in range(12)] + [f"{i} word " for i in range(12)]
    texts = [text(380 + 11 * (i % 12)) + (p * 230)[: 230 // len(p.encode()) * len(p)] + text(300) for i, p in enumerate(patterns)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = remove_repeats(docs).collect()
    assert [tuple(r)[1:4] + (r.kept_sha256,) for r in sorted(got, key=lambda r: r.doc_id)] == brute_force(texts)


def test_frequent_anchors_are_not_sorted_together(spark, monkeypatch):
    # Texts made up for the test: one passage in most of them, whole or in part, each between bytes of its own.
    monkeypatch.setattr(module, "FREQUENT", 20, raising=False)
    sort = module.repeated_stretches

    def small_sort(segments, leads, counts):
        assert len(segments) < 100
        return sort(segments, leads, counts)

    monkeypatch.setattr(module, "repeated_stretches", small_sort)
    draw = random.Random(5)
    text = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    passage = text(500)
    texts = [text(draw.randrange(300)) + passage[draw.randrange(3) * 40 :] + text(draw.randrange(300)) for _ in range(120)]
    texts += [text(400), text(100) + "-" * 300 + text(50), texts[0], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = remove_repeats(docs).collect()
    assert [tuple(r)[1:4] + (r.kept_sha256,) for r in sorted(got, key=lambda r: r.doc_id)] == brute_force(texts)


def test_repeated_rows_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a")], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 0)] + 2 * [(len(text), len(text))]
    assert remove_repeats(docs.limit(0)).count() == 0
