"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors gives a neighbour graph. The graph is cut into
parts of equal size that keep neighbours together, and a small classifier learns
to tell a vector's part. It then places every vector of the table in its most
probable part and sends each query to the several most probable ones, where all
candidates are ranked by their true inner product.

Equal vectors are kept once, with as many of the smallest ids as a result can
hold, so a vector that fills a third of the table costs nothing. Parts and their
queries are cut into blocks of bounded size; each pair of blocks is ranked on
its own, and a query's best rows of all blocks are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.session import ensure_checkpoint_dir

#: Rows that one part should hold.
PART_ROWS = 50_000


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row, by inner product."""
    near = np.empty((len(x), min(k, len(x) - 1)), np.int64)
    for at in range(0, len(x), 1000):
        score = x[at:at + 1000] @ x.T
        score[np.arange(len(score)), np.arange(at, at + len(score))] = -np.inf
        near[at:at + 1000] = np.argpartition(-score, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
    return near


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` parts of nearly equal size.

    Starts from median cuts along the widest direction; then vertices move to
    the part that holds most of their neighbours, the keenest first, as long as
    there is room.
    """
    part, todo = np.zeros(len(x), np.int64), [(np.arange(len(x)), 0, parts)]
    while todo:
        rows, first, n = todo.pop()
        if n == 1:
            part[rows] = first
            continue
        own = x[rows] - x[rows].mean(axis=0)
        along = own @ np.linalg.eigh(own.T @ own)[1][:, -1]
        cut, left = len(rows) * (n // 2) // n, np.argsort(along, kind="stable")
        todo += [(rows[left[:cut]], first, n // 2), (rows[left[cut:]], first + n // 2, n - n // 2)]
    room = int(np.ceil(1.1 * len(x) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(x), parts), np.float32)
        np.add.at(votes, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable")[:(gain > 0).sum()]:
            if size[best[row]] < room:
                size[part[row]] -= 1
                size[best[row]] += 1
                part[row], moved = best[row], moved + 1
        if moved < 0.002 * len(x):
            break
    return part


@dataclass
class Router:
    """A network with one hidden layer: a vector's chance to belong to each part."""
    weights: list[np.ndarray]

    def chances(self, x: np.ndarray) -> np.ndarray:
        return self._forward(x / np.linalg.norm(x, axis=1, keepdims=True))[1]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.weights
        hidden = np.maximum(x @ a + b, 0)
        z = hidden @ c + d
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return hidden, z / z.sum(axis=1, keepdims=True)


def fit_router(x: np.ndarray, target: np.ndarray, hidden: int = 128, epochs: int = 25) -> Router:
    """Learn the share of a row's neighbours in each part (``target``)."""
    rng = np.random.default_rng(3)
    size = [x.shape[1], hidden, target.shape[1]]
    router = Router([rng.normal(0, (2 / size[0]) ** 0.5, size[:2]).astype(np.float32), np.zeros(hidden, np.float32),
                     rng.normal(0, (1 / hidden) ** 0.5, size[1:]).astype(np.float32), np.zeros(size[2], np.float32)])
    mean, square, step = [0 * w for w in router.weights], [0 * w for w in router.weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows, step = order[at:at + 256], step + 1
            h, p = router._forward(x[rows])
            error = (p - target[rows]) / len(rows)
            back = (error @ router.weights[2].T) * (h > 0)
            for k, g in enumerate((x[rows].T @ back, back.sum(axis=0), h.T @ error, error.sum(axis=0))):
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                router.weights[k] -= 0.004 * (1 - epoch / epochs) * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)
    return router


def fit_parts(vectors: DataFrame, parts: int, sample_rows: int) -> Router | None:
    """Fit on the ``sample_rows`` vectors with the smallest hash of their id;
    None if there are too few to cut."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toPandas()
    parts = min(parts, len(rows) // 50)
    if parts < 2:
        return None
    x = np.stack(rows["embedding"].to_numpy()).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = neighbour_graph(x, 20)
    part = balanced_parts(x, near, parts)
    share = np.zeros((len(x), parts), np.float32)
    np.add.at(share, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    return fit_router(x, share)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of vectors that can be compared: not NULL or zero,
    all components finite, and of the commonest length."""
    value = F.col("embedding")
    good = vectors.select("vec_id", value.cast("array<float>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & (F.size(value) > 0)
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0))
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (length.n if length else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, parts: int | None = None, mass: float = 0.93,
            sample_rows: int = 12_000, block_rows: int = 8192, block_queries: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other rows with the largest
    inner product found for each row of ``vectors`` where ``is_query`` holds.

    A query goes to its most probable parts until they hold ``mass`` of the
    router's trust, so well separated vectors search little and others much.
    There is a part for every :data:`PART_ROWS` rows, 16 at least, as far as the
    sample can tell them apart (50 of its rows each). Ties go to the smaller ``vec_id``. Vectors that :func:`usable` leaves out
    are neither queries nor results.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = usable(vectors).checkpoint()
    parts = parts or max(16, vectors.count() // PART_ROWS)
    router = fit_parts(vectors, parts, sample_rows)

    def routed(batches: Iterator[pa.RecordBatch], most: float) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("embedding").values, np.float32).reshape(batch.num_rows, -1) if batch.num_rows else None
            if x is None:
                continue
            if router is None:
                chosen = [[0]] * len(x)
            else:
                chance = router.chances(x)
                order = np.argsort(-chance, axis=1, kind="stable")
                n = (np.cumsum(np.take_along_axis(chance, order, 1), axis=1) < most).sum(axis=1) + 1
                chosen = [o[:m] for o, m in zip(order, n, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int32()))], [*batch.schema.names, "part"])

    # of equal vectors, only the k + 1 smallest ids can be in a result
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    index = (vectors.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1).groupBy("embedding")
             .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select("ids", "embedding")
             .mapInArrow(lambda b: routed(b, 0.0), "ids array<bigint>, embedding array<float>, part array<int>")
             .withColumn("part", F.col("part")[0]).checkpoint())
    queries = (vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
               .mapInArrow(lambda b: routed(b, mass), "query_id bigint, embedding array<float>, part array<int>")
               .withColumn("part", F.explode("part")).checkpoint())

    # one row for each part
    rows = index.groupBy("part").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("row_blocks"))
    asked = queries.groupBy("part").agg(F.ceil(F.count("*") / block_queries).cast("int").alias("query_blocks"))
    blocks = F.broadcast(rows.join(asked, "part").checkpoint())

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    left = (index.join(blocks, "part").withColumn("row_block", F.pmod(F.xxhash64("ids"), F.col("row_blocks")).cast("int"))
            .withColumn("query_block", every("query_blocks")))
    right = (queries.join(blocks, "part").withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.col("query_blocks")).cast("int"))
             .withColumn("row_block", every("row_blocks")))

    def ranked(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": [], "score": [], "ids": []})
        x = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        q = np.stack(asked["embedding"].to_numpy()).astype(np.float64)
        n, score, least_id = min(k + 1, len(x)), q @ x.T, np.array([ids[0] for ids in rows["ids"]])
        cut = np.partition(score, len(x) - n, axis=1)[:, len(x) - n]
        slack = 1e-10 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()  # beyond rounding
        best, scores = [], []
        for i in range(len(q)):
            close = np.flatnonzero(score[i] >= cut[i] - slack[i])
            exact = (x[close] * q[i]).sum(axis=1)
            first = np.lexsort((least_id[close], -exact))[:n]  # of equal scores, the smallest ids
            best.append(close[first])
            scores.append(exact[first])
        return pd.DataFrame({"query_id": np.repeat(asked["query_id"].to_numpy(), n), "score": np.concatenate(scores),
                             "ids": rows["ids"].to_numpy()[np.concatenate(best)]})

    keys = ["part", "row_block", "query_block"]
    found = (left.select(*keys, "ids", "embedding").groupBy(*keys)
             .cogroup(right.select(*keys, "query_id", "embedding").groupBy(*keys))
             .applyInPandas(ranked, "query_id bigint, score double, ids array<bigint>")
             .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
