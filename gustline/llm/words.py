"""Words and word runs of many texts as 64-bit hashes, computed without a loop over words."""

from __future__ import annotations

import numpy as np

#: Characters hashed at once; this takes some 50 bytes for each.
AT_ONCE = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTERS = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_table(base: int, size: int) -> np.ndarray:
    """base to the power 0, 1, ... modulo 2 to the 64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(1 << max(20, (size - 1).bit_length()), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:size]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words one after another, and each text's number of words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    if len(texts) > 1 and sum(map(len, texts)) > AT_ONCE:
        parts = [word_hashes(texts[: len(texts) // 2]), word_hashes(texts[len(texts) // 2 :])]
        return tuple(map(np.concatenate, zip(*parts, strict=True)))
    raw = [t.encode().lower() for t in texts]
    text = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    word = np.concatenate([[False], ~_IS_SPACE[text]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A polynomial over the letters: prefix sums give every word's part, the inverse power moves it to the origin.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[text] * power_table(_ODD, len(text)))])
    hashes = mix((sums[ends] - sums[starts]) * power_table(pow(_ODD, -1, 1 << 64), len(text))[starts])
    limits = np.cumsum([len(r) + 1 for r in raw])
    return hashes, np.diff(np.searchsorted(starts, limits), prepend=0)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` neighbouring words of one text."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    hashes = np.full(count, length, np.uint64)
    for i in range(length):
        hashes = mix(hashes * np.uint64(3) + words[i : i + count])
    return hashes
