"""Benchmark decontamination with suffix arrays of the training texts.

Every task builds suffix arrays over the word sequences of its own documents
and binary-searches each suffix of the benchmark items in them. A suffix can
only matter where a whole window of benchmark words begins, so each array
holds just those suffixes, ordered by their first ``window`` words. Matches of
neighbouring suffixes are joined into the longest verbatim matches.

Nothing is shuffled: the benchmark goes to the tasks in blocks of a fixed
number of characters. A task searches all blocks one after the other while it has
its documents at hand, so they are read once, and each row collects its matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.words import ALPHANUMERIC, Words, text_of, word_slices

MATCH = "struct<doc_start:int,item_id:bigint,item_start:int,n_words:int>"


class Suffixes:
    """The suffixes of a benchmark block, one for each window of its items."""

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        self.window = window
        self.vocabulary = np.zeros(0, dtype=np.uint64)
        ids, starts, lengths, hashes = [], [], [], []
        for part in word_slices(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC):
            for row in range(len(part.row_start) - 1):
                words = part.hash[part.row_word[row]:part.row_word[row + 1]]
                length = min(window, len(words))
                for at in range(len(words) - length + 1 if length else 0):
                    ids.append(part.first + row)
                    starts.append(at)
                    lengths.append(length)
                    hashes.append(np.pad(words[at:at + length], (0, window - length)))
        self.item, self.start = np.array(ids, np.int64), np.array(starts, np.int64)
        self.length = np.array(lengths, np.int64)
        self.item_ids = [item for item, _ in items]
        grid = np.array(hashes, np.uint64).reshape(-1, window)
        used = np.arange(window) < self.length[:, None]
        self.vocabulary = np.unique(grid[used])
        # 0 stands for "no word": it sorts first and ends a short item
        self.words = np.where(used, np.searchsorted(self.vocabulary, grid) + 1, 0)

    def matches(self, part: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions in ``part`` and suffixes that match there in full."""
        none = np.zeros(0, np.int64)
        if not len(self.length) or not len(part.hash):
            return none, none
        at = np.minimum(np.searchsorted(self.vocabulary, part.hash), len(self.vocabulary) - 1)
        word = np.where(self.vocabulary[at] == part.hash, at + 1, 0)
        # how many known words follow in the same document
        stop = np.flatnonzero(np.append(word == 0, True))
        known = stop[np.searchsorted(stop, np.arange(len(word)))]
        known = np.minimum(known, part.row_word[1:][part.row]) - np.arange(len(word))
        suffix = np.flatnonzero(known >= self.length.min())
        if not len(suffix):
            return none, none
        columns = np.zeros((self.window, len(suffix)), np.int64)
        for k in range(self.window):
            more = known[suffix] > k
            columns[k, more] = word[suffix[more] + k]
        order = np.lexsort(columns[::-1])
        array, rows = suffix[order], columns[:, order]
        low, high = (self._bound(rows, after) for after in (False, True))
        count = high - low
        which = np.repeat(np.arange(len(count)), count)
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return array[low[which] + offset], which

    def _bound(self, rows: np.ndarray, after: bool) -> np.ndarray:
        """Binary search of all suffixes at once: the first row that isn't
        smaller (``after``: that is larger) in the suffix's own length."""
        low, high = np.zeros(len(self.length), np.int64), np.full(len(self.length), rows.shape[1])
        while (open_ := low < high).any():
            mid = np.where(open_, (low + high) // 2, 0)
            less, tied = np.zeros(len(low), bool), np.ones(len(low), bool)
            for k in range(self.window):
                tied &= k < self.length
                own, other = rows[k][mid], self.words[:, k]
                less |= tied & (own < other)
                tied &= own == other
            # tied has ended early for short suffixes: look whether all agreed
            same = ~less & self._agree(rows, mid)
            down = less | (same if after else False)
            low, high = np.where(open_ & down, mid + 1, low), np.where(open_ & ~down, mid, high)
        return low

    def _agree(self, rows: np.ndarray, mid: np.ndarray) -> np.ndarray:
        agree = np.ones(len(mid), bool)
        for k in range(self.window):
            agree &= (rows[k][mid] == self.words[:, k]) | (k >= self.length)
        return agree


def longest(position: np.ndarray, item: np.ndarray, start: np.ndarray, length: np.ndarray,
            row: np.ndarray) -> np.ndarray:
    """Join window matches that continue each other. Returns columns row,
    position, item, start, words."""
    order = np.lexsort((position, position - start, item, row))
    p, i, s, n, r = (x[order] for x in (position, item, start, length, row))
    new = np.ones(len(p), bool)
    new[1:] = (np.diff(r) != 0) | (np.diff(i) != 0) | (np.diff(p - s) != 0) | (np.diff(p) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(p)) - 1 if len(p) else first
    return np.stack([r[first], p[first], i[first], s[first], p[last] + n[last] - p[first]])


def benchmark_blocks(items: DataFrame, window: int, block_chars: int) -> Iterator[Suffixes]:
    """The benchmark's suffixes, about ``block_chars`` characters at a time."""
    items = items.select("item_id", text_of().alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Suffixes([(r.item_id, r.text) for r in rows], window)


def verbatim_matches(docs: DataFrame, items: DataFrame, window: int = 10,
                     block_chars: int = 8_000_000) -> DataFrame:
    """Longest verbatim matches between documents and benchmark items.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are ignored. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words`` and ``matches``, an array of (doc_start, item_id, item_start,
    n_words) counted in words, empty if there is none. Matches are at least
    ``window`` words long; an item with fewer words matches as a whole. Words
    are runs of letters, digits and non-ASCII characters in lower case. A NULL
    or empty text has no words and matches nothing; an item that is repeated
    verbatim counts once; rows that share a ``doc_id`` are separate rows.
    """
    blocks = list(benchmark_blocks(items, window, block_chars))
    found = docs.select("doc_id", "text")
    for suffixes in blocks:
        text = "" if suffixes is blocks[-1] else ", text string"  # for the next block
        found = found.mapInArrow(lambda batches, suffixes=suffixes, text=text: _matched(batches, suffixes, bool(text)),
                                 f"doc_id bigint, n_words bigint, matches array<{MATCH}>{text}")
    return found


def _matched(batches: Iterator[pa.RecordBatch], suffixes: Suffixes, keep_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, n_words = [], []
        for part in word_slices(batch.column("text"), ALPHANUMERIC):
            position, which = suffixes.matches(part)
            row = part.row[position]
            row, position, item, start, words = longest(
                position - part.row_word[row], suffixes.item[which], suffixes.start[which],
                suffixes.length[which], row)
            found = [[] for _ in range(len(part.row_start) - 1)]
            for r, p, i, s, n in zip(*(x.tolist() for x in (row, position, item, start, words)), strict=True):
                found[r].append({"doc_start": p, "item_id": suffixes.item_ids[i], "item_start": s, "n_words": n})
            rows += found
            n_words.append(np.diff(part.row_word))
        if "matches" in batch.schema.names:
            rows = [a + b for a, b in zip(batch.column("matches").to_pylist(), rows, strict=True)]
        kind = pa.list_(pa.struct([("doc_start", pa.int32()), ("item_id", pa.int64()),
                                   ("item_start", pa.int32()), ("n_words", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()),
             pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), pa.array(rows, kind),
             *([batch.column("text")] if keep_text else [])],
            ["doc_id", "n_words", "matches", *(["text"] if keep_text else [])])


def covered_words(matches: str = "matches") -> F.Column:
    """How many words lie in any of the matches."""
    return F.aggregate(
        F.array_sort(matches), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, m: F.struct(
            F.greatest(seen["end"], m["doc_start"] + m["n_words"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), m["doc_start"] + m["n_words"]
                                    - F.greatest(seen["end"], m["doc_start"]))).alias("n")),
        lambda seen: seen["n"].cast("bigint"))


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark passages, the number of
    items found, a SHA-256 of their sorted ids and whether there is any."""
    found = verbatim_matches(docs, items, window)
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", covered_words().alias("n_hit"), F.size(names).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10,
                         block_chars: int = 8_000_000) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their
    columns. Each row is judged by its own ``text``; nothing is shuffled."""
    for suffixes in benchmark_blocks(items, window, block_chars):
        docs = docs.mapInArrow(lambda batches, suffixes=suffixes: _clean(batches, suffixes), docs.schema)
    return docs


def _clean(batches: Iterator[pa.RecordBatch], suffixes: Suffixes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.ones(batch.num_rows, bool)
        for part in word_slices(batch.column("text"), ALPHANUMERIC):
            keep[part.first + part.row[suffixes.matches(part)[0]]] = False
        yield batch.filter(pa.array(keep))
