"""Toxicity scores by a bidirectional gated recurrent network with attention pooling, in numpy.

Every word enters as a few numbers: how much more often it, and the character runs inside it, occur in toxic
than in other labelled texts. The character runs recognise insults that are inflected, joined or new. The
network reads windows of words in both directions and pools them by attention; windows overlap by half and
cover the whole text, and the worst window decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import chunks
from .words import mix, word_hashes

WINDOW, STRIDE = 32, 16
HIDDEN = 8
#: Lengths in bytes of the character runs; a word also counts as a whole.
GRAMS = (4, 5, 6, 7)
INPUTS = 5
#: Evidence is kept for hashed runs in a table of fixed size.
SLOTS = 1 << 20
#: Labelled texts that a model learns from at most.
TRAINING_TEXTS = 4000


class Words:
    """The distinct words of some texts with the slots of their character runs, and where they occur."""

    def __init__(self, texts: list[str]):
        hashes, self.counts = word_hashes(texts)
        distinct, first, self.index = np.unique(hashes, return_index=True, return_inverse=True)
        words = b"\n".join(t.encode().lower() for t in texts).split()
        framed = [b"<" + words[i] + b">" for i in first.tolist()]
        self.sizes = np.fromiter(map(len, framed), np.int64, len(framed))
        del words
        text = np.frombuffer(b"".join(framed) + bytes(max(GRAMS)), np.uint8).astype(np.uint64)
        size = len(text) - max(GRAMS)
        room = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(size)
        self.whole, self.grams, rolled = (distinct % np.uint64(SLOTS)).astype(np.int32), [], np.zeros(size, np.uint64)
        for n in range(1, max(GRAMS) + 1):
            rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + text[n - 1 : n - 1 + size] + np.uint64(1)
            if n in GRAMS:
                starts = np.concatenate([[0], np.cumsum(np.maximum(0, self.sizes - n + 1))])
                self.grams.append(((mix(rolled[room >= n]) % np.uint64(SLOTS)).astype(np.int32), starts))

    def text_slots(self) -> Iterator[np.ndarray]:
        """Distinct slots of each text."""
        ends = np.cumsum(self.counts)
        for a, b in zip(ends - self.counts, ends, strict=True):
            own = np.unique(self.index[a:b])
            found = [self.whole[own]]
            for slots, starts in self.grams:
                sizes = starts[own + 1] - starts[own]
                found.append(slots[np.repeat(starts[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())])
            yield np.unique(np.concatenate(found))

    def inputs(self, evidence: np.ndarray) -> np.ndarray:
        """What the network reads for each distinct word, and a last row of zeros for places without a word."""
        out = np.zeros((len(self.whole) + 1, INPUTS), np.float32)
        count = np.zeros(len(self.whole), np.float32)
        out[:-1, 0], out[:-1, 4] = evidence[self.whole], 1
        high, low, total = np.full(len(count), -np.inf, np.float32), np.full(len(count), np.inf, np.float32), np.zeros(len(count), np.float32)
        for slots, starts in self.grams:
            some = np.flatnonzero(np.diff(starts))
            if len(some):
                values, first = evidence[slots], starts[some]
                high[some] = np.maximum(high[some], np.maximum.reduceat(values, first))
                low[some] = np.minimum(low[some], np.minimum.reduceat(values, first))
                total[some] += np.add.reduceat(values, first)
                count[some] += np.diff(starts)[some]
        known = count > 0
        out[:-1][known, 1:4] = np.stack([high[known], low[known], total[known] / count[known]], axis=1)
        return out

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers in each window, and the text that it belongs to; every text has one at least."""
        each = np.maximum(1, -(-(self.counts - WINDOW) // STRIDE) + 1)
        owner = np.repeat(np.arange(len(self.counts)), each)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
        last = np.maximum(0, self.counts - WINDOW)
        places = np.minimum(nth * STRIDE, last[owner])[:, None] + np.arange(WINDOW)
        missing = places >= self.counts[owner][:, None]
        places += (np.cumsum(self.counts) - self.counts)[owner][:, None]
        padded = np.append(self.index, len(self.whole))
        return padded[np.where(missing, len(self.index), places)], owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Parameters of the network; ``w``, ``u`` and ``b`` hold the update, reset and candidate parts side by side."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.values = {"out": normal(2 * HIDDEN), "attend": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in ("forward", "backward"):
            self.values |= {f"{way}_w": normal(INPUTS, 3 * HIDDEN), f"{way}_u": normal(HIDDEN, 3 * HIDDEN), f"{way}_b": np.zeros(3 * HIDDEN, np.float32)}

    def _read(self, x: np.ndarray, way: str, trace: list | None) -> np.ndarray:
        """States after each word, in the order of reading; x is (words, windows, inputs)."""
        w, u, b = (self.values[f"{way}_{k}"] for k in "wub")
        given, h, states = x @ w + b, np.zeros((x.shape[1], HIDDEN), np.float32), []
        for now in given:
            past = h @ u
            gates = _sigmoid(now[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(now[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
            if trace is not None:
                trace.append((h, keep, reset, new, past[:, 2 * HIDDEN :]))
            h = new + keep * (h - new)
            states.append(h)
        return np.stack(states)

    def score(self, x: np.ndarray, present: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """Log-odds of each window; x is (windows, words, inputs), ``present`` marks places with a word."""
        x = np.ascontiguousarray(x.transpose(1, 0, 2))
        ways = {"forward": x, "backward": x[::-1]}
        kept = {way: [] if traces is not None else None for way in ways}
        ahead, back = (self._read(some, way, kept[way]) for way, some in ways.items())
        states = np.concatenate([ahead, back[::-1]], axis=2)
        weights = np.where(present.T, states @ self.values["attend"], -1e9)
        weights = np.exp(weights - weights.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", weights, states)
        if traces is not None:
            traces |= {"ways": ways, "kept": kept, "states": states, "weights": weights, "pooled": pooled}
        return pooled @ self.values["out"] + self.values["bias"][0]

    def gradients(self, x: np.ndarray, present: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        t: dict = {}
        error = ((_sigmoid(self.score(x, present, t)) - labels) / len(labels)).astype(np.float32)
        to_pooled = error[:, None] * self.values["out"]
        to_weights = np.einsum("wh,twh->tw", to_pooled, t["states"])
        to_scores = t["weights"] * (to_weights - (t["weights"] * to_weights).sum(axis=0))
        to_states = t["weights"][:, :, None] * to_pooled + to_scores[:, :, None] * self.values["attend"]
        out = {"out": error @ t["pooled"], "bias": error.sum(keepdims=True), "attend": np.einsum("tw,twh->h", to_scores, t["states"])}
        for way, part in (("forward", to_states[:, :, :HIDDEN]), ("backward", to_states[::-1, :, HIDDEN:])):
            u, carried = self.values[f"{way}_u"], 0.0
            grads = {k: np.zeros_like(self.values[f"{way}_{k}"]) for k in "wub"}
            for now, come, (h, keep, reset, new, past) in zip(t["ways"][way][::-1], part[::-1], t["kept"][way][::-1], strict=True):
                to_h = come + carried
                to_new = to_h * (1 - keep) * (1 - new**2)
                to_keep = to_h * (h - new) * keep * (1 - keep)
                to_reset = to_new * past * reset * (1 - reset)
                to_given = np.concatenate([to_keep, to_reset, to_new], axis=1)
                to_past = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
                grads["w"] += now.T @ to_given
                grads["u"] += h.T @ to_past
                grads["b"] += to_given.sum(axis=0)
                carried = to_h * keep + to_past @ u.T
            out |= {f"{way}_{k}": g for k, g in grads.items()}
        return out


class ToxicityModel:
    """Evidence for character runs and words, and the network that reads it."""

    def __init__(self, evidence: np.ndarray, network: Network):
        self.evidence, self.network = evidence, network

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic: that of its worst window."""
        words = Words(texts)
        return _sigmoid(_worst(self.network, words.inputs(self.evidence), words)[0])


def _worst(network: Network, inputs: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds and word numbers of each text's worst window."""
    windows, owner = words.windows()
    odds = np.concatenate([network.score(inputs[some], _present(some, inputs)) for some in np.array_split(windows, len(windows) // 4096 + 1)])
    order = np.lexsort((odds, owner))
    last = order[np.searchsorted(owner, np.arange(len(words.counts)), "right") - 1]
    return odds[last], windows[last]


def _present(windows: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    present = windows < len(inputs) - 1
    present[:, 0] = True  # an empty text is read as one empty place
    return present


def _evidence(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Smoothed log-odds of a run's share of toxic texts against its share of the others; both are given as counts by label."""
    (good, bad), (n_good, n_bad) = seen, np.maximum(1, texts)
    prior = 2.0 * (bad + good + 1) / (bad + good + 2)  # as if seen that often in both kinds of text
    share = n_bad / (n_bad + n_good)
    return np.log(((bad + prior * share) / n_bad) / ((good + prior * (1 - share)) / n_good)).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, turns: int = 3, epochs: int = 5, batch: int = 256) -> ToxicityModel:
    """Learn from labelled texts. While the network learns, each half of them is described by evidence from the other."""
    words, labels = Words(texts), np.asarray(labels)
    network = Network()
    half = np.arange(len(texts)) % 2
    if not 0 < labels.sum() < len(labels):  # without examples of both kinds, no text counts as toxic
        network.values |= {"out": np.zeros(2 * HIDDEN, np.float32), "bias": np.full(1, -9, np.float32)}
        return ToxicityModel(np.zeros(SLOTS, np.float32), network)
    seen, sizes = np.zeros((2, 2, SLOTS), np.float32), np.zeros((2, 2))
    for h, label, slots in zip(half.tolist(), labels.tolist(), words.text_slots(), strict=True):
        seen[h, label, slots] += 1
        sizes[h, label] += 1
    inputs = [words.inputs(_evidence(seen[1 - k], sizes[1 - k])) for k in (0, 1)]
    draw, step = np.random.default_rng(1), 0
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.values.items()}
    network.values["bias"][0] = np.log(labels.mean() / (1 - labels.mean()))
    for turn in range(turns):
        if turn:
            both = [_worst(network, some, words)[1] for some in inputs]
        else:  # at first, the window with the most evidence
            windows, owner = words.windows()
            both = []
            for some in inputs:
                order = np.lexsort((some[windows, :2].max(axis=2).max(axis=1), owner))
                both.append(windows[order[np.searchsorted(owner, np.arange(len(texts)), "right") - 1]])
        chosen = np.where(half[:, None] == 0, both[0], both[1])
        x = np.where(half[:, None, None] == 0, inputs[0][chosen], inputs[1][chosen])
        present = _present(chosen, inputs[0])
        for _ in range(epochs):
            for some in np.array_split(draw.permutation(len(texts)), -(-len(texts) // batch)):
                step += 1
                for k, g in network.gradients(x[some], present[some], labels[some]).items():
                    first, second = moments[k]
                    first += 0.1 * (g - first)
                    second += 0.01 * (g * g - second)
                    network.values[k] -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(_evidence(seen.sum(axis=0), sizes.sum(axis=0)), network)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[list[str], np.ndarray]:
    """Up to ``most`` labelled texts, chosen by a hash of their ids. Rows without id, label or text are left out."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id").limit(most))
    own = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where("_text IS NOT NULL")
    rows = own.join(chosen, "_id").select("_text", "_label").toArrow()
    return rows.column(0).to_pylist(), rows.column(1).to_numpy().astype(np.int64)


def score_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a last column toxicity, from 0 to 1. All rows and other columns stay; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != "toxicity"]
    at = names.index(text_col)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, at):
            scores = shared.value.scores(texts).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], [*names, "toxicity"])

    kept = docs.select(*names)
    return kept.mapInArrow(score, kept.withColumn("toxicity", F.lit(0.0)).schema)
