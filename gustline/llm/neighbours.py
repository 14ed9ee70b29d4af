"""Approximate nearest neighbours by inner product: a neighbour graph, and greedy searches through it.

Equal vectors are one point, however many they are. Points are dealt into shards of bounded size, and each shard
gets a graph by NN-descent: every point starts with random neighbours, and joins then show it the neighbours of its
neighbours, of which it keeps the nearest, until few lists still change. A query walks through every shard's graph
from the same spread of starting points, always on from the nearest points it has seen; the best of all shards follow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.skew import join_groups
from ..session import new_run_folder

#: Points in a shard, on average. Places in a shard are 16-bit numbers.
SHARD = 8192
#: Neighbours that a point keeps while the graph is built, and how many new ones it asks in a round.
DEGREE, ASKED = 30, 8
#: The graph is done when less than this share of its links is still to be asked.
OPEN_SHARE = 0.05
#: Links to random points, which lead from one cluster to others.
RANDOM_LINKS = 4
#: Points that a walk keeps, and how many of them it goes on from in one step.
WIDTH, STEP = 128, 4
#: Queries in a block, and the parts that blocks and shards are dealt into; a pair of parts is one task.
BLOCK, GRID = 1024, (4, 32)


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the vectors that take part, one for each id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    some = df.where(F.forall(vector_col, finite) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull())
    return some.groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("vector"))


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _products(a: np.ndarray, rows: np.ndarray, b: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products of chosen rows of two matrices, a few megabytes at a time."""
    out, some = np.empty(len(rows), np.result_type(a, b)), max(1, 2**20 // a.shape[1])
    for i in range(0, len(rows), some):
        out[i : i + some] = np.einsum("ij,ij->i", a[rows[i : i + some]], b[columns[i : i + some]])
    return out


def _best(rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of (row, column, score) triples, the ``count`` best of each row, best first: row, rank, column."""
    order = np.lexsort((columns, -scores, rows))
    rows, columns = rows[order], columns[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    keep = rank < count
    return rows[keep], rank[keep], columns[keep]


def _first_links(points: pa.Table) -> pa.Table:
    """Random neighbours for every point of a shard. Links still to be asked are stored as -1 - place."""
    shard, n = points.column("shard")[0].as_py(), len(points.column("ids")[0].as_py()) // 8
    draw, degree = np.random.default_rng(shard), min(DEGREE, n - 1)
    steps = np.array([draw.choice(n - 1, degree, replace=False) + 1 for _ in range(n)], np.int64).reshape(n, degree)
    return _links_table(shard, -1 - (np.arange(n)[:, None] + steps) % n)


def _links_table(shard: int, near: np.ndarray) -> pa.Table:
    n, degree = near.shape
    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * degree, pa.int32()), pa.array(near.ravel().astype(np.int16)))
    return pa.table({"shard": pa.array([shard] * n, pa.int32()), "place": pa.array(np.arange(n), pa.int16()), "near": lists})


def _improve(heard: pa.Table, points: pa.Table) -> pa.Table:
    """Each point's nearest of its own neighbours (rows without ``via``) and of those it has heard of."""
    vectors = _vectors(points)
    n, near = len(vectors), _matrix(heard.column("near")).astype(np.int64)
    place, via = heard.column("place").to_numpy().astype(np.int64), heard.column("via").to_numpy().astype(np.int64)
    own = via < 0
    known = np.zeros((n, n), np.int8)  # 1: heard of, 2: own neighbour still to be asked, 3: own neighbour asked before
    told = near[~own]
    known[place[~own][:, None], np.where(told < 0, -1 - told, told)] = 1
    known[place[~own], via[~own]] = 1
    mine, at = near[own], place[own][:, None]
    asked = (mine >= 0) | (np.cumsum(mine < 0, axis=1) <= ASKED)
    known[at, np.where(mine < 0, -1 - mine, mine)] = np.where(asked, 3, 2)
    np.fill_diagonal(known, 0)
    rows, columns = np.nonzero(known)
    rows, rank, columns = _best(rows, columns, _products(vectors, rows, vectors, columns), near.shape[1])
    out = np.empty((n, near.shape[1]), np.int64)
    out[rows, rank] = np.where(known[rows, columns] == 3, columns, -1 - columns)
    return _links_table(points.column("shard")[0].as_py(), out)


def _vectors(points: pa.Table) -> np.ndarray:
    count = len(points.column("ids")[0].as_py()) // 8
    return np.frombuffer(points.column("vectors")[0].as_py(), np.float64).reshape(count, -1).astype(np.float32)


def _with_graph(links: pa.Table, points: pa.Table) -> pa.Table:
    """A shard ready for searches: its links lead both ways, the nearest first, with a few random ones."""
    vectors, near = _vectors(points), _matrix(links.column("near")).astype(np.int64)
    n, place = len(vectors), np.repeat(links.column("place").to_numpy().astype(np.int64), near.shape[1])
    near = np.where(near < 0, -1 - near, near).ravel()
    rows, columns = np.divmod(np.unique(np.concatenate([place * n + near, near * n + place])), n)
    rows, rank, columns = _best(rows, columns, _products(vectors, rows, vectors, columns), 2 * DEGREE)
    graph = np.repeat(np.arange(n, dtype=np.int16)[:, None], 2 * DEGREE + RANDOM_LINKS, axis=1)
    graph[rows, rank] = columns
    graph[:, 2 * DEGREE :] = np.random.default_rng(0).integers(0, n, (n, RANDOM_LINKS))
    return points.append_column("graph", pa.array([graph.tobytes()], pa.binary()))


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 20) -> tuple[DataFrame, DataFrame]:
    """The stored graph (one row per shard) and members (the ``count`` + 1 smallest ids of every point)."""
    spark, folder = vectors.sparkSession, new_run_folder(vectors.sparkSession, "neighbour-graph")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = _usable(vectors, id_col, vector_col).withColumn("n", first).where(F.col("n") <= count + 1)
    classes = stored(few.groupBy("vector").agg(F.min("id").alias("point"), F.array_sort(F.collect_list("id")).alias("members")), "points")
    shards = max(1, ceil(classes.count() / SHARD))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("point")
        content = [table.column("point").to_numpy().astype(np.int64), _matrix(table.column("vector")).astype(np.float64)]
        return pa.table([table.column("shard").slice(0, 1), *(pa.array([x.tobytes()], pa.binary()) for x in content)], ["shard", "ids", "vectors"])

    dealt = classes.select(F.pmod(F.xxhash64("point"), F.lit(shards)).cast("int").alias("shard"), "point", "vector")
    points = stored(dealt.groupBy("shard").applyInArrow(pack, "shard int, ids binary, vectors binary"), "shards")
    schema, turn = "shard int, place short, near array<short>", 0
    graph = stored(points.groupBy("shard").applyInArrow(_first_links, schema), "links-0")
    to_ask = F.filter("near", lambda x: x < 0)
    while True:
        state = graph.agg(F.sum(F.size(to_ask)).alias("open"), F.sum(F.size("near")).alias("all")).first()
        if (state["open"] or 0) <= OPEN_SHARE * (state["all"] or 0):
            break
        asks = graph.select("shard", "place", F.explode(F.slice(to_ask, 1, ASKED)).alias("x")).select("shard", "place", (-1 - F.col("x")).cast("short").alias("via"))
        asks = asks.union(asks.select("shard", F.col("via"), F.col("place")))
        heard = asks.join(graph.select("shard", F.col("place").alias("via"), "near"), ["shard", "via"]).select("shard", "place", "via", "near")
        heard = heard.union(graph.select("shard", "place", F.lit(-1).cast("short"), "near"))
        turn += 1
        graph = stored(heard.groupBy("shard").cogroup(points.groupBy("shard")).applyInArrow(_improve, schema), f"links-{turn}")
    index = graph.groupBy("shard").cogroup(points.groupBy("shard")).applyInArrow(_with_graph, "shard int, ids binary, vectors binary, graph binary")
    return stored(index, "index"), classes.select("point", "members")


def walk(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """The places of the best points that each query meets, in no order."""
    count, n = len(queries), len(vectors)
    starts = np.unique(np.linspace(0, n - 1, min(n, WIDTH)).astype(np.int64))
    beam, score = np.tile(starts, (count, 1)), queries @ vectors[starts].T
    done, seen = np.zeros(beam.shape, bool), np.zeros((count, n), bool)
    seen[:, starts] = True
    live = np.arange(count if n > WIDTH else 0)
    while len(live):
        ahead = np.where(done[live], -np.inf, score[live])
        pick = np.argpartition(-ahead, STEP, axis=1)[:, :STEP]
        done[live[:, None], pick] = True
        met = np.sort(graph[beam[live[:, None], pick]].reshape(len(live), -1), axis=1)
        new = ~seen[live[:, None], met]
        new[:, 1:] &= met[:, 1:] != met[:, :-1]
        row, column = np.nonzero(new)
        seen[live[row], met[row, column]] = True
        found = np.full(met.shape, -np.inf, np.float32)
        found[row, column] = _products(queries, live[row], vectors, met[row, column])
        both = np.concatenate([score[live], found], axis=1)
        best = np.argpartition(-both, WIDTH, axis=1)[:, :WIDTH]
        beam[live] = np.take_along_axis(np.concatenate([beam[live], met], axis=1), best, axis=1)
        score[live] = np.take_along_axis(both, best, axis=1)
        done[live] = np.take_along_axis(np.concatenate([done[live], ~new], axis=1), best, axis=1)
        live = live[~done[live].all(axis=1)]
    return beam


def _search(count: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, queries, ids, vectors, graph = (np.frombuffer(batch.column(k)[i].as_buffer(), kind) for k, kind in enumerate(["i8", "f8", "i8", "f8", "i2"]))
                queries, vectors, graph = queries.reshape(len(query_ids), -1), vectors.reshape(len(ids), -1), graph.reshape(len(ids), -1).astype(np.int64)
                rough = vectors.astype(np.float32)
                for start in range(0, len(queries), 256):
                    own = queries[start : start + 256]
                    beam = walk(own.astype(np.float32), rough, graph)
                    rows, columns = np.repeat(np.arange(len(own)), beam.shape[1]), beam.ravel()
                    scores = _products(own, rows, vectors, columns)
                    rows, _, columns = _best(rows, columns, scores, count + 1)
                    found = [query_ids[start + rows], ids[columns], _products(own, rows, vectors, columns)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["asked", "point", "score"])

    return search


def _blocks(queries: DataFrame) -> DataFrame:
    """(asked, vector) rows as blocks: their ids and a matrix of doubles."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                some = batch.slice(start, BLOCK)
                content = [some.column(0).to_numpy().astype(np.int64), _matrix(some.column(1)).astype(np.float64)]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in content], ["query_ids", "queries"])

    return queries.mapInArrow(pack, "query_ids binary, queries binary")


def _pairs(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Every block of queries beside every shard: both are dealt over a grid, one along its rows, one along its columns."""
    own = lambda column, size: F.pmod(F.xxhash64(column), F.lit(size)).cast("int")
    along = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    blocks = blocks.withColumn("across", own("query_ids", GRID[0])).withColumn("down", along(GRID[1]))
    shards = index.withColumn("down", own("shard", GRID[1])).withColumn("across", along(GRID[0]))
    # Spark's estimates leave out the copies, so it would broadcast far more than its limit, through the driver's memory.
    return blocks.join(shards.hint("merge"), ["across", "down"]).select("query_ids", "queries", "ids", "vectors", "graph")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` vectors found to have the largest inner product with each query: query_id, rank from 1, ``id_col``, score.

    Scores are exact, and ties go to the smaller id; a few of the true nearest may be missing. Vectors that are null
    or zero, or hold null or non-finite components, take no part. All others must have one length. Of rows that share
    an id, the one with the smallest vector counts. A query is never its own neighbour. Fewer candidates give fewer
    rows, and an empty table none.
    """
    spark, folder = vectors.sparkSession, new_run_folder(vectors.sparkSession, "neighbour-search")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    index, members = build_index(vectors, id_col, vector_col, count)
    rows = stored(_usable(queries, id_col, vector_col), "queries")
    asked = stored(rows.groupBy("vector").agg(F.min("id").alias("asked"), F.count("*").alias("copies")), "asked")

    pairs = _pairs(_blocks(asked.select("asked", "vector")), index)
    found = pairs.mapInArrow(_search(count), "asked long, point long, score double")

    def best(df: DataFrame, column: str) -> DataFrame:
        order = Window.partitionBy("asked").orderBy(F.desc("score"), column)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count + 1).drop("rank")

    single = best(found, "point").join(members, "point").select("asked", F.explode("members").alias("id"), "score")
    lists = best(single, "id").groupBy("asked").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("near"))
    answers = stored(asked.join(lists, "asked").select("vector", "copies", "near"), "answers")
    others = join_groups(rows, answers, "vector", "copies").select(F.col("id").alias("query_id"), F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, count).alias("near"))
    ranked = others.select("query_id", F.posexplode("near").alias("place", "one"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias(id_col), (-F.col("one.below")).alias("score"))
