import hashlib
import random
import re

import pytest

from gustline.llm import prefix_tree as tree


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    children = {path: [p for p in members if len(p) == len(path) + 1 and p[: len(path)] == path] for path in members}

    def total(path):
        leaves, saved = 0 if children[path] else 1, 0
        if path:
            saved = (len(members[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1]))
        for child in children[path]:
            more = total(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    rows = []
    for path, ids in members.items():
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(path))))
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(ids), len(path), parent, len(ids), len(children[path]), *total(path), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def table(spark, conversations):
    rows = [(i, n, role, text, "x", i) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string, id long")


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_a_tree_made_by_hand(spark, partitions):
    # Invented turns: many conversations share beginnings, a third are equal, some are empty and one is long.
    draw = random.Random(partitions)
    conversations = {i: [(draw.choice(["user", "assistant"]), draw.choice(["hello there", "a b  c", ""])) for _ in range(draw.randint(0, 6))] for i in range(200)}
    for i in range(0, 200, 3):
        conversations[i + 1000] = [("system", "you are kind"), ("user", "hi")]
    conversations[7] = [("user", f"step {n // 2}") for n in range(150)]
    conversations[8] = conversations[7][:140] + [("user", "else")]
    conversations[9] = conversations[7][:9]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        empty = spark.createDataFrame([(i,) for i, turns in conversations.items() if not turns], "conv_id long")
        got = tree.prefix_tree(table(spark, conversations), empty).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert sorted(map(tuple, got), key=str) == by_hand(conversations)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, "a"), (1, 0, "", None), (1, 0, "", None), (2, 5, "", "a"), (None, 1, "x", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = tree.prefix_tree(turns).collect()
    assert sorted(map(tuple, got), key=str) == by_hand({1: [("", "a"), ("", ""), ("", "")], 2: [("", "a")]})
    assert tree.prefix_tree(turns.limit(0)).count() == 0
    assert [r.n_convs for r in tree.prefix_tree(turns.limit(0), turns.select("conv_id")).collect()] == [2]
