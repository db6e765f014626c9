"""Ranked lexical search for many queries over all documents at once.

Queries share terms, and common ones share whole sets of them. The sets are mined
first: in every query the terms stand in order of how many queries have them,
and neighbouring pairs that several queries share are merged, over and over. That
gives a graph in which each node is the sum of two others, down to single
terms, and each query is one node. A task computes every node once for the
documents at hand, so a shared set's partial scores are materialised once and all
queries that hold it add them up from there.

Nothing but counts and each task's best documents is shuffled: the graph goes to
the tasks, and documents are read twice, for the terms' document frequencies and
for the scores. Many queries are taken in blocks with a fixed number of terms,
with two passes for each block. Queries with the same terms are evaluated once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm.words import ALPHANUMERIC, Words, word_slices
from stagecraft.session import ensure_checkpoint_dir

#: Numbers that a task holds at once for scores in the making.
CELLS = 4_000_000
#: Found documents that a task gathers before it drops all but the best.
GATHERED = 500_000
_LAST = np.iinfo(np.int64).max


@dataclass
class TermGraph:
    """How to sum up the terms of many queries."""
    terms: np.ndarray       # hashes of all terms, sorted
    leaf_term: np.ndarray   # the first nodes: a term, as often as a query has it
    leaf_count: np.ndarray
    levels: list[np.ndarray]  # further nodes, level by level: the two they add up
    roots: np.ndarray       # the node of each query


def term_graph(terms: list[np.ndarray], counts: list[np.ndarray]) -> TermGraph:
    """The graph of queries given as different terms and how often each occurs."""
    sizes = [len(t) for t in terms]
    query = np.repeat(np.arange(len(terms)), sizes)
    vocabulary, term = np.unique(np.concatenate(terms), return_inverse=True)
    leaves, node, uses = np.unique(np.stack([term, np.concatenate(counts)]), axis=1, return_inverse=True, return_counts=True)
    node = node.reshape(-1)
    order = np.lexsort((node, -uses[node], query))
    query, node = query[order], node[order]
    levels, n, shared = [], leaves.shape[1], True
    while len(node) > len(terms):
        pair = np.flatnonzero(query[:-1] == query[1:])
        both = np.stack([node[pair], node[pair + 1]])
        _, which, uses = np.unique(both, axis=1, return_inverse=True, return_counts=True)
        which = which.reshape(-1)
        # a pair is merged if it is shared by more queries than both its neighbours
        rank = np.zeros(len(node) + 1, np.int64)
        rank[pair + 1] = uses[which] * (len(uses) + 1) + which + 1
        here = pair + 1
        after = np.append(rank[1:], 0)
        merge = pair[(rank[here] > rank[here - 1]) & (rank[here] > after[here]) & ((uses[which] > 1) | (not shared))]
        if not len(merge):
            shared = False  # only each query's own sums are left
            continue
        level, new = np.unique(np.stack([node[merge], node[merge + 1]]), axis=1, return_inverse=True)
        levels.append(level)
        node[merge] = n + new.reshape(-1)
        n += level.shape[1]
        node, query = np.delete(node, merge + 1), np.delete(query, merge + 1)
    return TermGraph(vocabulary, leaves[0], leaves[1], levels, node)


def _terms_in(part: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and frequency of all known terms, by row."""
    at = np.minimum(np.searchsorted(vocabulary, part.hash), len(vocabulary) - 1)
    known = vocabulary[at] == part.hash
    cell, times = np.unique(part.row[known] * len(vocabulary) + at[known], return_counts=True)
    return cell // len(vocabulary), cell % len(vocabulary), times


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Over all rows of a task: documents with each term, then documents with
    any word (term -1) and words (term -2)."""
    documents, texts, words = np.zeros(len(vocabulary), np.int64), 0, 0
    for batch in batches:
        for part in word_slices(batch.column(0), ALPHANUMERIC):
            documents += np.bincount(_terms_in(part, vocabulary)[1], minlength=len(vocabulary))
            texts += int((np.diff(part.row_word) > 0).sum())
            words += len(part.hash)
    held = np.flatnonzero(documents)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2]), pa.int64()),
                                      pa.array(np.append(documents[held], [texts, words]), pa.int64())], ["term", "n"])


def _scores(graph: TermGraph, weight: np.ndarray, part: Words, texts: int, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of all queries (rows) for some documents (columns) at a time, with
    the first of these documents."""
    row, term, times = _terms_in(part, graph.terms)
    # Python's integers: the product can pass 64 bits
    damp = np.array([25 + 75 * n * texts // words for n in np.diff(part.row_word).tolist()], np.int64)
    value = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * damp[row]))
    nodes = len(graph.leaf_term) + sum(level.shape[1] for level in graph.levels)
    step = max(1, CELLS // (nodes + len(graph.terms)))
    for first in range(0, len(part.row_word) - 1, step):
        of = slice(*np.searchsorted(row, [first, first + step]))
        width = min(step, len(part.row_word) - 1 - first)
        single = np.zeros((len(graph.terms), width), np.int64)
        single[term[of], row[of] - first] = value[of]
        sums, n = np.empty((nodes, width), np.int64), len(graph.leaf_term)
        np.multiply(single[graph.leaf_term], graph.leaf_count[:, None], out=sums[:n])
        for left, right in graph.levels:
            np.add(sums[left], sums[right], out=sums[n:n + len(left)])
            n += len(left)
        yield first, sums[graph.roots]


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Of columns query, document and score, the ``k`` best of each query."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    return found[:, place < k]


def _ranked(batches: Iterator[pa.RecordBatch], graph: TermGraph, weight: np.ndarray, keys: pa.Array,
            texts: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    found, fresh, least = np.zeros((3, 0), np.int64), [], np.ones(len(graph.roots), np.int64)
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy(zero_copy_only=False)
        for part in word_slices(batch.column("text"), ALPHANUMERIC):
            for first, scores in _scores(graph, weight, part, texts, words):
                query, column = np.nonzero(scores >= least[:, None])
                fresh.append(np.stack([query, ids[part.first + first + column], scores[query, column]]))
                if sum(x.shape[1] for x in fresh) > GATHERED:
                    found, fresh = _best(np.concatenate([found, *fresh], axis=1), k), []
                    full = np.flatnonzero(np.bincount(found[0], minlength=len(least)) == k)
                    least[full] = found[2, np.searchsorted(found[0], full, "right") - 1]
    query, doc_id, score = _best(np.concatenate([found, *fresh], axis=1), k)
    yield pa.RecordBatch.from_arrays([keys.take(pa.array(query)), pa.array(doc_id, mask=doc_id == _LAST),
                                      pa.array(score)], ["query", "doc_id", "score"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, counts = [], []
        for part in word_slices(batch.column("text"), ALPHANUMERIC):
            for a, b in zip(part.row_word[:-1], part.row_word[1:], strict=True):
                term, count = np.unique(part.hash[a:b], return_counts=True)
                terms.append(term.view(np.int64))
                counts.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(terms, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
            ["row", "terms", "counts"])


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 1_000_000) -> DataFrame:
    """The ``k`` best documents for the text of every row of ``items``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns
    are ignored. Returns ``item_id, rank`` (from 1), ``doc_id, score``, with fewer
    rows where fewer documents share a term with the item. Terms are runs of
    letters, digits and non-ASCII characters in lower case, compared by 64-bit
    hashes. A term counts the more the fewer documents have it, and the less for
    each further time that a document has it, above all in long documents; an
    item's repeated terms count repeatedly. Equal scores go by ``doc_id``, NULL last.
    Texts that are NULL or have no term find nothing and are never found. Repeated
    documents are ranked one by one; repeated items each get their rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = items.select(F.struct("item_id").alias("row"), F.col("text").cast("string"))
    kind = rows.schema["row"].dataType.simpleString()
    queries = (rows.mapInArrow(_query_terms, f"row {kind}, terms array<bigint>, counts array<bigint>")
               .where(F.size("terms") > 0)
               .select("row.item_id", "terms", "counts",
                       F.sha2(F.concat_ws(";", F.array_join("terms", ","), F.array_join("counts", ",")), 256).alias("query"))
               .checkpoint())
    different = queries.dropDuplicates(["query"]).select("query", "terms", "counts")
    blocks = math.ceil((different.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_terms)
    found = spark.createDataFrame([], "query string, doc_id bigint, score bigint")
    for block in range(blocks):
        table = different.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()
        if table.num_rows:
            found = found.unionByName(_block(docs.select("doc_id", F.col("text").cast("string")), table, k))
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return queries.select("item_id", "query").join(best, "query").select("item_id", "rank", "doc_id", "score")


def _block(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Each task's best documents for some queries."""
    lists = lambda name: [np.array(x) for x in queries[name].to_pylist()]
    graph = term_graph([terms.view(np.uint64) for terms in lists("terms")], lists("counts"))
    counted = (docs.select("text").mapInArrow(lambda batches: _counted(batches, graph.terms), "term bigint, n bigint")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    n = dict(zip(counted["term"].to_pylist(), counted["n"].to_pylist(), strict=True))
    texts, words = n.get(-1, 0), n.get(-2, 0)
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n.get(term, 0) + 1)))
                       for term in range(len(graph.terms))], np.int64)
    keys = queries["query"].combine_chunks()
    return docs.mapInArrow(lambda batches: _ranked(batches, graph, weight, keys, texts, words, k),
                           "query string, doc_id bigint, score bigint")
