"""URL filtering: rules decide where they apply, a pair of character models decides the rest.

URLs that rules accept and URLs that they reject each train a Markov model of variable order. A URL
without a rule is judged by the difference of its log-likelihoods per character, against a threshold
calibrated on ruled URLs that neither model has seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest context, in characters.
ORDER = 5
#: Counts live in a table of fixed size, indexed by hashes, so a model never grows with the corpus.
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
#: Weight of the next shorter context, in characters seen.
BACK_OFF = 2.0
#: One in so many ruled URLs calibrates the threshold.
HELD_OUT = 5
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _LETTERS, _LETTERS.lower())


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of a few rules such as ``example.net/en/`` that covers the host or a parent of it, and the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _slots(urls: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For every character of the URLs and their ends, by length of context: the table slots of the run that
    it ends and of the context before it; and the URL that it belongs to."""
    raw = [u.encode() for u in urls]
    text = np.frombuffer(b"".join(b"\x02" * ORDER + u + b"\x03" for u in raw), np.uint8).astype(np.uint64)
    text[(text >= 48) & (text <= 57)] = 48  # numbers differ from page to page: only their length counts
    owner = np.repeat(np.arange(len(raw)), [len(u) + 1 for u in raw])
    at = np.arange(len(owner)) + ORDER * (owner + 1)
    hashed, runs, contexts = np.zeros(len(at), np.uint64), [], []
    for back in range(ORDER + 1):
        last = hashed ^ (text[at] * np.uint64(0xC2B2AE3D27D4EB4F))
        for values, slots in ((last, runs), (hashed, contexts)):
            mixed = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
            slots.append((mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
        if back < ORDER:
            hashed = (hashed + text[at - back - 1] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return runs, contexts, owner


class UrlModel:
    """Counts of runs and contexts for accepted (1) and rejected (0) URLs, and the calibrated threshold."""

    def __init__(self, runs: np.ndarray, contexts: np.ndarray, threshold: float = 0.0):
        self.runs, self.contexts, self.threshold = runs, contexts, threshold

    def scores(self, urls: list[str]) -> np.ndarray:
        """Log-likelihood under the accepted model minus that under the rejected one, per character."""
        if not urls:
            return np.empty(0)
        runs, contexts, owner = _slots(urls)
        difference = 0.0
        for label, sign in ((1, 1), (0, -1)):
            p = np.full(len(owner), 1 / 256)
            for run, context in zip(runs, contexts, strict=True):
                p = (self.runs[label][run] + BACK_OFF * p) / (np.maximum(self.contexts[label][context], self.runs[label][run]) + BACK_OFF)
            difference = difference + sign * np.log(p)
        return np.bincount(owner, difference, len(urls)) / np.bincount(owner, minlength=len(urls))


def train(labelled: DataFrame, url_col: str = "url", label_col: str = "accepted") -> UrlModel:
    """Count all labelled URLs on the executors; only the tables of fixed size reach the driver."""
    seen = labelled.select(F.coalesce(url_col, F.lit("")).alias("url"), F.col(label_col).cast("int").alias("label"))
    held = F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(HELD_OUT)) == 0

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2, SLOTS), np.int64)
        for rows in batches:
            urls, labels = rows.column(0).to_pylist(), rows.column(1).to_numpy()
            for label in (0, 1):
                if some := [u for u, x in zip(urls, labels, strict=True) if x == label]:
                    for k, slots in enumerate(_slots(some)[:2]):
                        total[label, k] += np.bincount(np.concatenate(slots), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["slot", "n"])

    counts = seen.where(~held).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    tables = np.zeros(4 * SLOTS)
    tables[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    tables = tables.reshape(2, 2, SLOTS)
    model = UrlModel(tables[:, 0], tables[:, 1])
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            bins = np.clip(np.round(shared.value.scores(rows.column(0).to_pylist()) * 100), -1000, 1000).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), rows.column(1)], ["bin", "label"])

    bins = seen.where(held).mapInArrow(score, "bin long, label int").groupBy("bin", "label").agg(F.count("*").alias("n")).collect()
    model.threshold = _threshold([(r["bin"], r["label"], r["n"]) for r in bins])
    return model


def _threshold(bins: list[tuple[int, int, int]]) -> float:
    """The score that parts both labels with the highest mean accuracy; 0 if one of them is missing."""
    table = np.zeros((2, 2002))
    for place, label, n in bins:
        table[label, place + 1001] += n
    if not table.sum(axis=1).all():
        return 0.0
    below = np.cumsum(table, axis=1) / table.sum(axis=1, keepdims=True)
    balance = below[0] - below[1]
    best = np.flatnonzero(balance >= balance.max() - 1e-12)
    return (float(best.mean()) - 1001 + 0.5) / 100


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict for every URL: ``id_col``, host, path, rule, score and verdict (allow or block).

    The score is null where a rule decides. A null URL counts as empty, and empty ones are judged like any
    other. Without ruled URLs the models know nothing and all others are allowed. Rows are kept as they are.
    """
    verdicts: Mapping[str, str] = dict.fromkeys(allow, "allow") | dict.fromkeys(block, "block")
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col).alias("id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), verdicts))
    accepted = F.lit(False)
    for rule in allow:
        accepted = accepted | (F.col("rule") == rule)
    model = pages.sparkSession.sparkContext.broadcast(train(ruled.where("rule IS NOT NULL").withColumn("accepted", accepted)))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            urls, rules = rows.column(1).to_pylist(), rows.column(4).to_pylist()
            open_rows = [i for i, r in enumerate(rules) if r is None]
            scores = dict(zip(open_rows, model.value.scores([urls[i] for i in open_rows]).tolist(), strict=True))
            said = [verdicts[r] if r else "allow" if scores[i] >= model.value.threshold else "block" for i, r in enumerate(rules)]
            columns = [rows.column(0), *rows.columns[2:5], pa.array([scores.get(i) for i in range(len(rules))], pa.float64()), pa.array(said, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "host", "path", "rule", "score", "verdict"])

    kind = pages.schema[id_col].dataType.simpleString()
    return ruled.mapInArrow(judge, f"`{id_col}` {kind}, host string, path string, rule string, score double, verdict string")
