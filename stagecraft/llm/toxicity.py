"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms: lower-cased words and their first letters
(so that inflected forms of one stem count together), as 64-bit hashes. The
machine adds a weight for each term and, for each pair of terms, the product
of two small vectors; so it learns pairs (an insult beside a group's name)
whose parts are harmless alone, which additive weights miss.

Fitting uses at most ``sample_rows`` labelled rows. Spark counts the terms of
that sample by label; only the ``terms`` most telling ones, and for each
sampled row which of them it has, go to the driver. Scoring is one pass over
the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.words import ALPHANUMERIC, SubstringHashes, Words, word_slices
from stagecraft.session import ensure_checkpoint_dir

#: Besides whole words, their first so many bytes are terms.
PREFIXES = (4, 5, 6, 7)
#: Least evidence (G-test statistic) for a term to be used.
LEAST_EVIDENCE = 16.0


def terms_of(part: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays: row and term hash."""
    yield part.row, part.hash
    hashes = SubstringHashes(part.data)
    for n in PREFIXES:
        longer = np.flatnonzero(part.end - part.start > n)
        start = part.start[longer]
        yield part.row[longer], hashes(start, start + n) ^ np.uint64(n)


@dataclass
class FactorizationMachine:
    terms: np.ndarray       # sorted hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def __post_init__(self):
        self._maybe = np.zeros(1 << 16, bool)  # a cheap first look
        self._maybe[self.terms & np.uint64(0xFFFF)] = True

    def incidence(self, texts: pa.Array) -> np.ndarray:
        """Which row has which term, as a 0/1 matrix of a few thousand columns
        at most; callers pass a bounded number of rows."""
        found = np.zeros((len(texts), len(self.terms)), np.float32)
        if len(self.terms):
            for part in word_slices(texts, ALPHANUMERIC):
                for row, term in terms_of(part):
                    near = np.flatnonzero(self._maybe[term & np.uint64(0xFFFF)])
                    at = np.minimum(np.searchsorted(self.terms, term[near]), len(self.terms) - 1)
                    same = self.terms[at] == term[near]
                    found[part.first + row[near[same]], at[same]] = 1
        return found

    def score(self, x: np.ndarray) -> np.ndarray:
        return _logistic(_raw(x, self.bias, self.weights, self.factors))


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _raw(x: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    # x is 0/1, so its square is x
    return bias + x @ weights + 0.5 * ((x @ factors) ** 2 - x @ factors ** 2).sum(axis=1)


def fit_machine(x: np.ndarray, y: np.ndarray, rank: int = 8, steps: int = 300, decay: float = 1e-5,
                rate: float = 0.05) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit bias, weights and factors to 0/1 rows by logistic loss (Adam, all
    rows in each step)."""
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    x, y = x.astype(np.float32), y.astype(np.float32)
    params = [np.array([np.log(share / (1 - share))], np.float32), np.zeros(x.shape[1], np.float32),
              np.random.default_rng(7).normal(0, 0.05, (x.shape[1], rank)).astype(np.float32)]
    mean, square = [0 * p for p in params], [0 * p for p in params]
    for step in range(1, steps + 1):
        bias, weights, factors = params
        error = (_logistic(_raw(x, bias[0], weights, factors)) - y) / len(y)
        gradients = [np.array([error.sum()]), x.T @ error + decay * weights,
                     x.T @ (error[:, None] * (x @ factors)) - (x.T @ error)[:, None] * factors + decay * factors]
        for k, g in enumerate(gradients):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            params[k] = params[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return float(params[0][0]), params[1], params[2]


def fit_toxicity(docs: DataFrame, labels: DataFrame, use: Column | None = None,
                 sample_rows: int = 20_000, terms: int = 512) -> FactorizationMachine:
    """Learn ``labels.toxic`` (0/1) from ``docs.text``, joined by ``doc_id``.

    ``use`` limits the labelled rows to learn from. Of those, the
    ``sample_rows`` with the smallest hash of ``doc_id`` are used. Rows whose
    label or id is NULL are not used. Without labels every score is 0; with
    only one label it is near that label.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    chosen = (known if use is None else known.where(use)).orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    # sample_rows bounds what is broadcast
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").checkpoint()
    rows = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not rows:
        return FactorizationMachine(np.zeros(0, np.uint64), -30.0, np.zeros(0), np.zeros((0, 1)))
    n0, n1 = rows.get(0, 0), rows.get(1, 0)

    def evidence(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.ln(seen / expected)).otherwise(0.0)

    counts = sample.mapInArrow(_term_counts, "term bigint, n0 bigint, n1 bigint").groupBy("term").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    both = F.col("n0") + F.col("n1")
    g = (evidence(F.col("n0"), both * n0 / (n0 + n1)) + evidence(F.col("n1"), both * n1 / (n0 + n1))
         + evidence(n0 - F.col("n0"), (n0 + n1 - both) * n0 / (n0 + n1))
         + evidence(n1 - F.col("n1"), (n0 + n1 - both) * n1 / (n0 + n1)))
    best = counts.withColumn("g", g).where(F.col("g") >= LEAST_EVIDENCE).orderBy(F.desc("g"), "term").limit(terms)
    machine = FactorizationMachine(
        np.sort(np.array([r.term for r in best.collect()], np.int64).view(np.uint64)), 0.0, np.zeros(0), np.zeros(0))

    def incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            has = machine.incidence(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([np.flatnonzero(x) for x in has], pa.list_(pa.int32()))],
                ["toxic", "has"])

    seen = sample.mapInArrow(incidence, "toxic int, has array<int>").toPandas()
    x = np.zeros((len(seen), len(machine.terms)), np.float32)
    for row, has in enumerate(seen["has"]):
        x[row, has] = 1
    # rows come in any order; sorted ones give the same sums each time
    order = np.lexsort((*x.T[:64], seen["toxic"].to_numpy()))
    machine.bias, machine.weights, machine.factors = fit_machine(
        x[order], seen["toxic"].to_numpy(np.float64)[order])
    return machine


def _small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows by label and term, summed over each batch of rows."""
    for batch in _small(batches):
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        found = []
        for part in word_slices(batch.column("text"), ALPHANUMERIC):
            row, term = (np.concatenate(x) for x in zip(*terms_of(part), strict=True))
            order = np.lexsort((row, term))
            row, term = row[order], term[order]
            new = np.ones(len(row), bool)
            new[1:] = (np.diff(row) != 0) | (term[1:] != term[:-1])
            found.append(pd.DataFrame({"term": term[new].view(np.int64), "n1": toxic[part.first + row[new]]}))
        if found:
            sums = pd.concat(found).groupby("term")["n1"].agg(["size", "sum"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums.index.to_numpy()), pa.array((sums["size"] - sums["sum"]).to_numpy(np.int64)),
                 pa.array(sums["sum"].to_numpy(np.int64))], ["term", "n0", "n1"])


def toxicity_scores(docs: DataFrame, machine: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs``. A NULL or empty
    text gets the score of a text without telling terms."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            score = machine.score(machine.incidence(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(score, pa.float64()),
                 pa.array(score >= threshold).cast(pa.int32())], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double, predicted int")


def without_toxic(docs: DataFrame, machine: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            yield batch.filter(pa.array(machine.score(machine.incidence(batch.column("text"))) < threshold))

    return docs.mapInArrow(kept, docs.schema)
