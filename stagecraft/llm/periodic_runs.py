"""Periodic runs: stretches of words that repeat with a fixed period.

A run is found from string synchronising sets. At each scale a hash of the next
few words selects positions: one is selected where the smallest hash of a window
lies at one of its ends. That depends on the following words only, so a stretch
that comes again selects the same positions again, and each window's length holds
at least one. Where two neighbouring selected positions with equal words after them
lie ``p`` apart, ``p`` is proposed as a period, and the run is extended both ways
as far as words ``p`` apart agree. Scales grow by half, which leaves room in three
periods for a window, the words compared and the step to the next copy.

Short periods, whose stretches are too regular for selected positions to tell
them apart, are looked for directly: words ``p`` apart are compared for each such
``p``.

Documents are independent: tasks take them in slices, and nothing is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.words import byte_slices, mixed

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class _Stretches:
    """Hashes of stretches of a sequence, from sums of its mixed values."""

    def __init__(self, values: np.ndarray):
        up, down = (np.full(len(values) + 1, b, np.uint64) for b in (_BASE, _INVERSE))
        up[0] = down[0] = 1
        self._down = np.cumprod(down, dtype=np.uint64)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mixed(values.astype(np.uint64) + np.uint64(1)) * np.cumprod(up, dtype=np.uint64)[:-1],
                  out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]


def _agreement(hashes: _Stretches, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (``back``: before them) are the
    same, at most ``most``: binary search of all pairs at once."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        mid = (low + high + 1) // 2
        same = hashes(a - mid, a) == hashes(b - mid, b) if back else hashes(a, a + mid) == hashes(b, b + mid)
        low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
    return low


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each place on."""
    have, size = values, 1
    while size < width:
        step = min(size, width - size)
        have, size = np.minimum(have[:len(have) - step], have[step:]), size + step
    return have


def find_runs(words: np.ndarray, bounds: np.ndarray, shortest: int = 24, periods: int = 3) -> np.ndarray:
    """All runs of the texts ``words[bounds[i]:bounds[i + 1]]``, where words are
    numbers: rows of text, start, length and period, by start, then period.

    A run has at least ``shortest`` words and ``periods`` (3 or more) periods, its
    period is the smallest it has, and no neighbouring word continues it.
    """
    none = np.zeros((0, 4), np.int64)
    sizes = np.diff(bounds)
    if not len(words) or sizes.max() < shortest:
        return none
    text = np.repeat(np.arange(len(sizes)), sizes)
    found = []  # start, end, period: places in words
    short = max(8, -(-shortest // periods))
    for period in range(1, short + 1):
        same = (words[:-period] == words[period:]) & (text[:-period] == text[period:])
        edge = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
        start, end = edge[::2], edge[1::2] + period
        found.append(np.stack([start, end, np.full(len(start), period)], axis=1))
    hashes, ends, low = _Stretches(words), bounds[text + 1], short + 1
    while periods * low <= sizes.max():
        high = low + low // 2
        window = 2 * low - high + 1  # window + compared words fit in two periods
        at = np.arange(max(0, len(words) - (high - window) + 1))
        smallest = mixed(hashes(at, at + high - window))
        least = _smallest(smallest, window + 1) if len(smallest) > window else smallest[:0]
        n = len(least)
        chosen = np.flatnonzero((least == smallest[:n]) | (least == smallest[window:window + n]))
        chosen = chosen[chosen + high <= ends[chosen]]
        context = hashes(chosen, chosen + high)
        order = np.lexsort((chosen, context))
        a, b = chosen[order[:-1]], chosen[order[1:]]
        pair = (context[order[:-1]] == context[order[1:]]) & (b - a >= low) & (b - a <= high) & (text[a] == text[b])
        a, b = a[pair], b[pair]
        before = _agreement(hashes, a, b, a - bounds[text[a]], back=True)
        after = _agreement(hashes, a, b, ends[b] - b, back=False)
        found.append(np.stack([a - before, b + after, b - a], axis=1))
        low = high + 1
    runs = np.concatenate(found)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[(length >= shortest) & (length >= periods * runs[:, 2])]
    # one stretch can be found with several multiples of its period
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    start, end, period = runs[new].T
    order = np.lexsort((period, start))
    return np.stack([text[start], start - bounds[text[start]], end - start, period], axis=1)[order]


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Equal words as equal numbers, and where each text begins."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(words) for words in texts], out=bounds[1:])
    numbers: dict[bytes, int] = {}
    fresh = count()
    each = (numbers.setdefault(word, next(fresh)) for words in texts for word in words)
    return np.fromiter(each, np.int64, bounds[-1]), bounds


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _searched(batches: Iterator[pa.RecordBatch], shortest: int, periods: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        n_words, all_runs, collapsed = [], [], []
        for part in byte_slices(batch.column("text")):
            data = part.data.tobytes()
            # bytes.split() parts at ASCII white space only
            texts = [data[a:b].split() for a, b in zip(part.row_start[:-1], part.row_start[1:], strict=True)]
            runs = find_runs(*_numbered(texts), shortest, periods)
            bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            for row, words in enumerate(texts):
                own = runs[bounds[row]:bounds[row + 1], 1:]
                n_words.append(len(words))
                all_runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in own.tolist()])
                collapsed.append(b" ".join(_without_repeats(words, own) if len(own) else words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(n_words, pa.int64()), pa.array(all_runs, kind),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["row", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, *keep: str, shortest: int = 24, periods: int = 3) -> DataFrame:
    """The runs of every text: the columns ``keep``, ``n_words``, ``runs`` (an
    array of start, length and period in words, by start, then period) and
    ``collapsed``, the words joined by one space without those that a run holds after
    its first period.

    Words are runs of anything but ASCII white space; case counts. A NULL or
    empty text has no words. Each row is a text of its own, whatever its id.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("string"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(lambda batches: _searched(batches, shortest, periods),
                            f"row {kind}, n_words bigint, runs {RUNS}, collapsed string")
    return found.select("row.*", "n_words", "runs", "collapsed")


def run_report(docs: DataFrame, shortest: int = 24, periods: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the number of runs, the run with the most
    periods (the first, if several; NULLs without a run) with that number in
    thousandths, and SHA-256 digests of all runs and of the collapsed text."""
    digest = lambda value: F.sha2(value.cast("binary"), 256)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    # a/b > c/d is compared as a*d > c*b, so that no two ratios look equal
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    found = periodic_runs(docs, "doc_id", shortest=shortest, periods=periods).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        digest(listed).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
