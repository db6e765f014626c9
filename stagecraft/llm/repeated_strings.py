"""Remove every string of ``length`` bytes that occurred before, across all texts.

A suffix array of all bytes would hold each text a hundred times over. So only
suffixes at anchors are sorted: in every window of ``length`` bytes, the anchor
is the place where the least hash of ``GRAM`` bytes begins. Equal windows have
their anchor at the same place, so no repeat is missed, and about one byte in
forty begins an anchored suffix.

Suffixes are ordered in two steps, first by a shallow prefix, the anchor's
bytes. Only where several share that are they ordered further, by all bytes
that their windows cover. Neighbours in that order that agree in full are
repeats. What is left are the ends of repeated passages, where suffixes share
the anchor but not all bytes around it; their windows are compared in the same
way in small blocks, and at last one by one.

Bytes are compared by 64-bit hashes. Sorting streams through each task, and a
passage in every text still has few rows among those of all anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm.words import Slice, SubstringHashes, byte_slices, text_of
from stagecraft.session import ensure_checkpoint_dir

GRAM = 20
#: Windows that are compared together before single ones are.
BLOCK = 8


def anchored_windows(part: Slice, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: row, first and last window start
    (in ``part.data``), the anchor, and hashes of the anchor's bytes and of all covered bytes."""
    none = np.zeros(0, np.int64)
    data, n = part.data, len(part.data)
    if n < length:
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    hashes = SubstringHashes(data)
    gram = min(GRAM, length)
    place = np.arange(n - gram + 1)
    bits = np.uint64(int(n).bit_length())
    # ties go to the leftmost, as the place is in the low bits
    least = (hashes(place, place + gram) >> bits << bits) | place.astype(np.uint64)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    # windows must end in the row where they begin
    inside = np.zeros(n + 1, np.int64)
    size = np.diff(part.row_start)
    rows = np.flatnonzero(size >= length)
    inside[part.row_start[rows]] += 1
    inside[part.row_start[rows] + size[rows] - length + 1] -= 1
    inside = np.cumsum(inside[:len(least)]) > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    new[part.row_start[rows]] = True
    last = inside.copy()
    last[:-1] &= ~inside[1:] | new[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(last)
    anchor = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(part.row_start, first, "right") - 1
    return row, first, last, anchor, hashes(anchor, anchor + gram), hashes(first, last + length)


_RUN = "doc_id bigint, start int, size struct<more:smallint,anchor:smallint>, shallow bigint, deep bigint"


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64())
        for part in byte_slices(batch.column("text")):
            row, first, last, anchor, shallow, deep = anchored_windows(part, length)
            # both hashes count when runs are compared, so 40 and 48 bits do
            yield _runs(ids.take(pa.array(part.first + row)), first - part.row_start[row], last - first, anchor - first,
                        shallow >> np.uint64(24), deep >> np.uint64(16))


def _runs(ids: pa.Array, start, more, anchor, shallow, deep) -> pa.RecordBatch:
    size = pa.StructArray.from_arrays([pa.array(x.astype(np.int16)) for x in (more, anchor)], ["more", "anchor"])
    return pa.RecordBatch.from_arrays([ids, pa.array(start.astype(np.int32)), size, pa.array(shallow.view(np.int64)),
                                       pa.array(deep.view(np.int64))], ["doc_id", "start", "size", "shallow", "deep"])


def _blocks(batches: Iterator[pa.RecordBatch], length: int, block: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut runs of windows into blocks, counted from the anchor. ``shallow`` is
    now what all windows that a full block can have share, and ``windows`` has a
    hash of each, to tell apart those that share it."""
    for batch in batches:
        batch = batch.filter(batch.column("runs").is_valid())
        runs = batch.column("runs")
        counts = np.diff(runs.offsets.to_numpy())
        row_of = np.repeat(np.arange(batch.num_rows), counts)
        start, more, anchor = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in range(3))
        for part in byte_slices(batch.column("text")):
            own = np.flatnonzero((row_of >= part.first) & (row_of < part.first + len(part.row_start) - 1))
            begin = part.row_start[row_of[own] - part.first]
            end = part.row_start[row_of[own] - part.first + 1]
            # distance from window start to anchor, largest first
            far, near = anchor[own], anchor[own] - more[own]
            n = far // block - near // block + 1
            which = np.repeat(np.arange(len(own)), n)
            number = (near // block)[which] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            place = (begin + start[own] + far)[which]   # of the anchor
            low = np.maximum(place - np.minimum(far[which], number * block + block - 1), begin[which])
            high = place - np.maximum(near[which], number * block)
            core = place - number * block
            good = (high + length <= end[which]) & (low <= high)
            which, low, high, core, place = (x[good] for x in (which, low, high, core, place))
            hashes = SubstringHashes(part.data)
            n = high - low + 1
            offsets = np.append(0, np.cumsum(n))
            single = np.repeat(low - offsets[:-1], n) + np.arange(offsets[-1])
            windows = (hashes(single, single + length) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            ids = batch.column("doc_id").cast(pa.int64()).take(pa.array(row_of[own][which]))
            rows = _runs(ids, low - begin[which], high - low, place - low, hashes(core, core + length - block + 1),
                         hashes(low, high + length))
            yield rows.append_column("windows", pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(windows)))


def _place() -> Column:
    return F.struct("doc_id", "start")


def _sorted_out(runs: DataFrame) -> DataFrame:
    """Runs that occur again (``again``), and those that share only part of
    their bytes with others."""
    group = Window.partitionBy("shallow")  # comes first, so that one shuffle serves both
    return (runs.withColumn("mixed", F.min("deep").over(group) < F.max("deep").over(group))
            .withColumn("first", F.first(_place()).over(Window.partitionBy("shallow", "deep").orderBy("doc_id", "start")))
            .withColumn("again", _place() > F.col("first")).where("again or mixed").drop("deep", "mixed", "first"))


def repeated_windows(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, start, more``: the windows that begin at ``start`` to ``start +
    more`` (bytes) also occur earlier: in a smaller ``doc_id`` or further up.
    ``docs`` has ``doc_id, text``, without NULL texts."""
    ensure_checkpoint_dir(docs.sparkSession)
    runs = _sorted_out(docs.where(F.col("doc_id").isNotNull()).mapInArrow(lambda b: _anchors(b, length), _RUN)).drop(
        "shallow").checkpoint()
    ends = runs.where("not again").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "size.more", "size.anchor")).alias("runs"))
    # a left join, like the one that cuts the texts, so that both use one shuffle of them
    blocks = _sorted_out(docs.join(ends, "doc_id", "left").mapInArrow(lambda b: _blocks(b, length), _RUN + ", windows array<int>"))
    more = F.col("size.more").cast("int")
    whole = F.array(F.struct(F.col("start"), more.alias("more"), F.xxhash64("doc_id", "start").alias("key")))
    single = F.transform("windows", lambda w, i: F.struct(
        (F.col("start") + i).alias("start"), F.lit(0).alias("more"), F.xxhash64("shallow", w).alias("key")))
    pieces = blocks.select("doc_id", "again", F.explode(F.when(F.col("again"), whole).otherwise(single)).alias("x")).select(
        "doc_id", "again", "x.*")
    seen = F.first(_place()).over(Window.partitionBy("key").orderBy("doc_id", "start"))
    return runs.where("again").select("doc_id", "start", more.alias("more")).unionByName(
        pieces.withColumn("first", seen).where(F.col("again") | (_place() > F.col("first"))).select("doc_id", "start", "more"))


def without_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for each row of ``docs``: the size of
    its UTF-8 text, the maximal runs of removed bytes (start, end) and what
    remains, as bytes.

    Strings are judged on the texts as given. NULL is an empty text, and texts
    under ``length`` bytes keep everything, as do rows without ``doc_id``. Ids
    should be unique; rows that share one lose the spans of all of them.
    """
    docs = docs.select("doc_id", text_of().alias("text"))
    found = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "more")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                sizes, spans, kept = [], [], []
                for text, runs in zip(rows.column("text").cast(pa.binary()).to_pylist(), rows.column("found"), strict=True):
                    merged = _merged(runs, length, len(text)) if runs.is_valid else []
                    sizes.append(len(text))
                    spans.append([{"start": a, "end": b} for a, b in merged])
                    edges = [0, *(x for span in merged for x in span), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "spans", "kept"])

    return docs.join(found, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary")


def _merged(runs: pa.ListScalar, length: int, size: int) -> list[tuple[int, int]]:
    start, more = (runs.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
    order = np.argsort(start)
    start, end = start[order], np.minimum(np.maximum.accumulate((start + more + length)[order]), size)
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return [(int(a), int(b)) for a, b in zip(start[new], end[np.append(new[1:] - 1, len(end) - 1)], strict=True) if a < b]


def string_report(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document: bytes, removed bytes, runs of them, and a SHA-256 of what
    remains."""
    return without_repeated_strings(docs, length).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
