import math
import re
from collections import Counter

import numpy as np
import pytest

from gustline.llm.language_model import PAIR, _summed, score_documents, tokens, train

# Texts made up for the test, with odd ones among them.
TRAINING = ["the cat sat on the mat", "The dog sat on\tthe log", "a cat and a dog", None, "", "the the the", "a cat sat", "on the mat the cat sat"]
OTHERS = ["the bird sat", "zebra", "", None, "a cat " * 30_000]


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]


def test_counts_and_probabilities(spark):
    seen = Counter(w for t in TRAINING for w in words(t))
    total, distinct = sum(seen.values()), len(seen)
    model = train(spark.createDataFrame([(t,) for t in TRAINING], "text string").repartition(3))
    rows = score_documents(spark.createDataFrame(list(enumerate(TRAINING + OTHERS)), "doc_id long, text string"), model).collect()
    for r, text in zip(rows, TRAINING + OTHERS, strict=True):
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words(text))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words(text)), sum(seen[w] > 0 for w in words(text)), total)
        assert r.base_score == pytest.approx(base)
    # After any word, the chances of all words, the end and one unknown word add up to one.
    for context in ("the", "a", "sat", "mat"):
        chances = [after(model, context, w) for w in [*filter(None, seen), "unknown", None]]
        assert sum(chances) == pytest.approx(1, abs=1e-6)


def after(model, context, word):
    """A word's chance after another; None is the end of the text."""
    before, now, _ = tokens([context if word is None else f"{context} {word}"])
    return float(model.chances(before[1:2], now[1:2])[0])


def test_empty_training_table(spark):
    model = train(spark.createDataFrame([], "text string"))
    rows = score_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).collect()
    assert rows[0].n_known == 0 and np.isfinite(rows[0].score)


def test_sums_of_counts_have_64_bits():
    rows = np.array([(1, 2, 2_000_000_000)] * 3 + [(1, 3, 1)], PAIR)
    assert _summed(rows, rows["word"], wide=True)[0]["n"].tolist() == [6_000_000_000, 1]


def chance(before, word, pairs):
    """The interpolated Kneser-Ney probability of a word after another, from all pairs of the training texts."""

    def discounts(counts):
        n = [max(sum(c == k for c in counts), 1e-9) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        found = [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
        return [d if 0 < d < k + 1 else usual for k, (d, usual) in enumerate(zip(found, (0.5, 0.75, 0.9), strict=True))]

    cut = lambda n, d: max(0, n - (d[min(n, 3) - 1] if n else 0))
    own, preceding = discounts(pairs.values()), Counter(w for _, w in pairs)
    lower = discounts(preceding.values())
    spare = sum(min(n, lower[min(n, 3) - 1]) for n in preceding.values()) / len(pairs)
    single = cut(preceding[word], lower) / len(pairs) + spare / (len(preceding) + 1)
    followers = [n for (b, _), n in pairs.items() if b == before]
    if not followers:
        return single
    left = sum(own[min(n, 3) - 1] for n in followers)
    return (cut(pairs[before, word], own) + left * single) / sum(followers)


def test_scores_equal_a_model_made_by_hand(spark):
    # Invented words, some frequent and some rare, so that all discounts are in use; one text comes twice.
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{int(x)}" for x in draw.zipf(1.4, 30) % 60) for _ in range(150)]
    pairs = Counter(pair for t in texts for pair in zip(["<start>", *words(t)], words(t)))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0], "never seen"])], "doc_id long, text string, word string")
    for r in score_documents(table, train(table.where("doc_id < 150"))).collect():
        text = [*texts, texts[0], "never seen"][r.doc_id]
        expected = sum(math.log10(chance(b, w, pairs)) for b, w in zip(["<start>", *words(text)], words(text)))
        assert r.score == pytest.approx(expected, rel=1e-9)
