"""Approximate nearest neighbours with robust-pruned graphs, one for each shard."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import saved

DEGREE, BEAM, SPREAD = 24, 48, 1.2


def _distances(x: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    gap = x[at] - to[:, None]
    return np.einsum("ijk,ijk->ij", gap, gap)


def beam_search(x: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph towards all queries at once; return the nearest nodes found, and how near.

    Each step opens every query's nearest node that isn't open yet and keeps the
    ``beam`` nearest of what it has seen; a query is done when all of those are open.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(x)), bool)
    seen[:, start] = True
    nodes = np.full((n, beam), start)
    far = np.full((n, beam), np.inf, np.float32)
    far[:, 0] = _distances(x, nodes[:, :1], queries)[:, 0]
    opened = np.isinf(far)
    while not opened.all():
        best = np.where(opened, np.inf, far).argmin(1)
        opened[rows[:, 0], best] = True
        near = graph[nodes[rows[:, 0], best]]
        d = np.where(seen[rows, near], np.inf, _distances(x, near, queries)).astype(np.float32)
        seen[rows, near] = True
        nodes, far = np.hstack([nodes, near]), np.hstack([far, d])
        opened = np.hstack([opened, np.isinf(d)])
        keep = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        nodes, far, opened = nodes[rows, keep], far[rows, keep], opened[rows, keep]
    order = np.argsort(far, axis=1)
    return nodes[rows, order], far[rows, order]


def robust_prune(x: np.ndarray, points: np.ndarray, near: np.ndarray, degree: int, spread: float) -> np.ndarray:
    """Choose each point's links among the candidates ``near``: the nearest first.

    A candidate is dropped once a chosen one is ``spread`` times nearer to it than the point
    is, so that the links point in different directions. Free places link to the point itself.
    """
    rows = np.arange(len(points))
    near = np.sort(near, axis=1)
    far = _distances(x, near, x[points])
    far[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
    far[near == points[:, None]] = np.inf
    spots, links = x[near], np.repeat(points[:, None], degree, 1)
    left = far.copy()
    for i in range(degree):
        best = left.argmin(1)
        live = np.isfinite(left[rows, best])
        if not live.any():
            break
        links[live, i] = near[live, best[live]]
        gap = spots - spots[rows, best][:, None]
        left[(spread ** 2 * np.einsum("ijk,ijk->ij", gap, gap) <= far) | ~live[:, None]] = np.inf
        left[rows, best] = np.inf
    return links


def build_graph(x: np.ndarray, degree: int = DEGREE, beam: int = BEAM, spread: float = SPREAD,
                batch: int = 256) -> tuple[np.ndarray, int]:
    """Link the vectors ``x`` to a graph that a greedy walk can search from its returned start."""
    random = np.random.default_rng(3)
    start = int(((x - x.mean(0)) ** 2).sum(1).argmin())
    graph = random.integers(0, len(x), (len(x), degree))
    for points in np.array_split(random.permutation(len(x)), ceil(len(x) / batch)):
        found, _ = beam_search(x, graph, start, x[points], beam)
        graph[points] = robust_prune(x, points, np.hstack([found, graph[points]]), degree, spread)
        # Link back, and prune again where that makes more links than fit.
        to, back = graph[points].ravel(), np.repeat(points, degree)
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        ends, first, count = np.unique(to, return_index=True, return_counts=True)
        slot = np.arange(len(to)) - np.repeat(first, count)
        more = np.repeat(ends[:, None], min(int(count.max()), 4 * degree), 1)
        fits = slot < more.shape[1]
        more[np.repeat(np.arange(len(ends)), count)[fits], slot[fits]] = back[fits]
        for part in np.array_split(np.arange(len(ends)), ceil(len(ends) / 512)):
            graph[ends[part]] = robust_prune(x, ends[part], np.hstack([more[part], graph[ends[part]]]), degree, spread)
    return graph, start


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False)) \
        & F.coalesce(F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, shard_rows: int = 8192, beam: int = 96,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Find the ``k`` nearest other vectors of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in double
    precision; ties go to the smaller id. Equal vectors are one node of a graph, whose
    ``k`` + 1 smallest ids are kept: no others can be among the nearest. Every shard
    holds about ``shard_rows`` nodes, and answers all queries in blocks. Vectors that aren't
    :func:`usable` take no part, and those of different lengths are never compared.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("v"),
                          is_query.alias("ask")).filter(usable(F.col("v")) & F.col("vec_id").isNotNull())
    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    nodes = saved(rows.withColumn("_n", first).filter(F.col("_n") <= k + 1)
                  .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "nodes")
    shards = ceil(nodes.count() / shard_rows) or 1

    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(frame["v"]).astype(np.float32)
        graph, start = build_graph(x)
        return pd.DataFrame({"dim": [key[0]], "shard": [key[1]], "start": [start], "x": [x.tobytes()],
                             "graph": [graph.astype(np.int32).tobytes()], "ids": [list(frame["ids"])]})

    graphs = saved(nodes.withColumn("dim", F.size("v")).withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)))
                   .groupBy("dim", "shard")
                   .applyInPandas(build, "dim int, shard long, start long, x binary, graph binary, ids array<array<long>>"),
                   "graphs")
    asked = rows.filter("ask").select("vec_id", "v", F.size("v").alias("dim"))
    blocks = ceil(asked.count() / 256) or 1

    def block(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dim": [key[0]], "asked": [frame["vec_id"].to_numpy("<i8").tobytes()],
                             "q": [np.stack(frame["v"]).astype("<f4").tobytes()]})

    queries = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("dim", "block") \
        .applyInPandas(block, "dim int, asked binary, q binary")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for f in frames for r in f.itertuples()):
            x, q = (np.frombuffer(b, "<f4").reshape(-1, row.dim) for b in (row.x, row.q))
            graph = np.frombuffer(row.graph, np.int32).reshape(len(x), -1)
            found, far = beam_search(x, graph, row.start, q, beam)
            out = []
            for query, vector, near, d in zip(np.frombuffer(row.asked, "<i8"), q.astype(float), found, far, strict=True):
                near = near[np.isfinite(d)][:2 * k + 2]
                exact = np.sqrt(((x[near].astype(float) - vector) ** 2).sum(1))
                pairs = sorted((s, i) for s, n in zip(exact, near, strict=True) for i in row.ids[n] if i != query)
                out += [(query, i, s) for s, i in pairs[:k]]
            yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = queries.repartition(blocks, "asked").join(graphs, "dim") \
        .mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
