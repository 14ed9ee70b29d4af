import random

import numpy as np

from gustline.llm.toxicity import INPUTS, Network, labelled_texts, score_documents, train


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    network = Network()
    network.values = {k: v.astype(np.float64) for k, v in network.values.items()}
    x, present, labels = draw.standard_normal((5, 6, INPUTS)), draw.random((5, 6)) < 0.8, np.array([0, 1, 1, 0, 1])
    present[:, 0] = True
    loss = lambda: np.mean(np.logaddexp(0, (1 - 2 * labels) * network.score(x, present)))
    for name, gradient in network.gradients(x, present, labels).items():
        flat = network.values[name].reshape(-1)
        for i in draw.integers(0, len(flat), 3):
            flat[i] += 1e-3
            above = loss()
            flat[i] -= 2e-3
            below = loss()
            flat[i] += 1e-3
            assert abs((above - below) / 2e-3 - gradient.reshape(-1)[i]) < 2e-3, name


def made_up_corpus(n):
    """Invented texts; every fifth has an insult, in one of several forms, somewhere in it."""
    draw = random.Random(4)
    rows = []
    for i in range(n):
        words = ["".join(draw.choice("abdeilmnorst") for _ in range(draw.randrange(2, 8))) for _ in range(draw.randrange(5, 300))]
        if i % 5 == 0:
            words[draw.randrange(len(words))] = draw.choice(["grobnik", "GROBNIKS", "xgrobnikly", "fuzzak"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_held_out_texts_are_recognised(spark):
    rows = made_up_corpus(900)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    model = train(*labelled_texts(docs, labels))
    scores = {r.doc_id: r.toxicity for r in score_documents(docs, model).collect()}
    right = [(scores[i] >= 0.3) == bool(y) for i, _, y in rows if i % 3 == 0]
    assert np.mean(right) > 0.95


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "a " * 100_000)], "doc_id long, text string")
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r.toxicity for r in score_documents(docs, train(*labelled_texts(docs, empty))).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert score_documents(docs.limit(0), train([], np.array([]))).count() == 0
