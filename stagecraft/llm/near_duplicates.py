"""Near-duplicate documents: an exact n-gram Jaccard join with signature trees.

A document is the set of its word n-grams, as 64-bit hashes. Documents whose
sets agree by ``percent`` or more are linked, and classes are what links
connect. No link is lost:

1. Equal sets are one set from here on.
2. All n-grams are put in one order, common ones last. Two sets that agree
   enough share one of the first (100 - percent) % of each. So only documents
   that share such an n-gram are compared.
3. Among those, each is first compared with the group's first document. True
   links join most copies into classes at once, without looking at pairs.
4. Groups of similar size that still span several classes are searched by signature trees. A
   node holds the range of its sets' sizes and the union of their bitmaps. Two
   nodes are followed down together only while some pair below them could still
   agree enough and isn't in one class yet. Large groups are cut into blocks,
   and each pair of blocks is its own task.
5. Every pair found is checked on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm.words import NOT_SPACE, mixed, runs_of, some_rows, text_of, word_slices
from stagecraft.operators.components import connected_components
from stagecraft.session import ensure_checkpoint_dir

#: Least width of a set's bitmap; larger sets have at least twice as many bits as n-grams.
SIGNATURE_BITS = 1024
BLOCK = 1000
LEAF = 32


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text; a text of fewer words is one
    n-gram as a whole, and one without words has none."""
    for part in word_slices(texts, NOT_SPACE):
        grams = runs_of(part.hash, n)
        for first, stop in zip(part.row_word[:-1].tolist(), part.row_word[1:].tolist(), strict=True):
            if stop - first >= n:
                yield np.unique(grams[first:stop - n + 1])
            else:
                yield runs_of(part.hash[first:stop], stop - first) ^ np.uint64(stop - first) if stop > first \
                    else np.zeros(0, np.uint64)


def common_shingles(docs: DataFrame, n: int, sample_rows: int = 4000, most: int = 50_000) -> np.ndarray:
    """N-grams that occur in several documents of a bounded sample. They only
    decide the order of comparison, never a result."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = list(shingle_sets(batch.column("text")[at:at + 500], n))
                shingle, seen = np.unique(np.concatenate(sets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(seen)], ["shingle", "n"])

    rows = (some_rows(docs.select("doc_id", "text"), "doc_id", sample_rows).select("text").mapInArrow(counted, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where("n > 2").orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toPandas())
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _signature(shingles: np.ndarray) -> bytes:
    width = max(SIGNATURE_BITS, 1 << (2 * len(shingles)).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[shingles & np.uint64(width - 1)] = 1
    return np.packbits(bits).tobytes()


def _outlines(docs: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: set size, a hash of the set, and the n-grams to compare by."""
    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, prefixes, signatures = [], [], [], []
            for s in shingle_sets(batch.column("text"), n):
                size = len(s)
                sizes.append(size)
                hashes.append(int(mixed(s ^ np.uint64(size)).sum(dtype=np.uint64)) >> 1)
                signatures.append(_signature(s))
                keep = size - -(-percent * size // 100) + 1 if size else 0
                if size and len(common):
                    at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    often = common[at] == s
                    s = np.concatenate([s[~often], s[often]])
                prefixes.append(s[:keep].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "prefix", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        outlined, "doc_id bigint, n_shingles bigint, set_hash bigint, prefix array<bigint>, signature binary")


def _id_filter(ids: DataFrame, most_bits: int = 1 << 27) -> np.ndarray:
    """A bitmap of hashed ids: about sixteen bits for each, within a bound. It
    may let others pass, never the other way round."""
    n = ids.count()
    bits = min(most_bits, max(1 << 12, 1 << (16 * n).bit_length()))
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    words = ids.groupBy((bit / 32).cast("long").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("word")).toPandas()
    out = np.zeros(bits // 32, np.uint32)
    out[words["at"].to_numpy(np.int64)] = words["word"].to_numpy(np.int64)
    return out


def _full_sets(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """The sets of the given documents, and perhaps a few others. Texts are not moved."""
    passes = _id_filter(ids)
    bits = 32 * len(passes)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((passes[bit // 32] >> (bit % 32).astype(np.uint32) & 1).astype(bool)))
            for at in range(0, batch.num_rows, 500):
                sets = list(shingle_sets(batch.column("text")[at:at + 500], n))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:at + 500].cast(pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(bits)).alias("bit")).mapInArrow(
        made, "doc_id bigint, shingles array<bigint>")


class Bitmaps:
    """Bitmaps of different widths (powers of two), by place."""

    def __init__(self, signatures: list[bytes]):
        size = np.array([len(x) // 8 for x in signatures], np.int64)
        self.width, self.place, self.rows = size, np.zeros(len(size), np.int64), {}
        for width in np.unique(size).tolist():
            own = np.flatnonzero(size == width)
            self.place[own] = np.arange(len(own))
            self.rows[width] = np.frombuffer(b"".join(signatures[i] for i in own), np.uint64).reshape(-1, width)

    def folded(self, at: np.ndarray, width: int, to: int) -> np.ndarray:
        """Rows of one width, narrowed: places that differ by ``to`` become one."""
        rows = self.rows[width][self.place[at]]
        return rows if width == to else np.bitwise_or.reduce(rows.reshape(len(at), -1, to), axis=1)

    def least(self) -> np.ndarray:
        """All bitmaps in the least width."""
        out = np.zeros((len(self.width), SIGNATURE_BITS // 64), np.uint64)
        for width in self.rows:
            own = np.flatnonzero(self.width == width)
            out[own] = self.folded(own, width, SIGNATURE_BITS // 64)
        return out


def _may_agree(size_x: np.ndarray, size_y: np.ndarray, bits_x: Bitmaps, x: np.ndarray, bits_y: Bitmaps, y: np.ndarray,
               percent: int) -> np.ndarray:
    """An n-gram whose bit the other set lacks isn't in it."""
    keep = 100 * np.minimum(size_x, size_y) >= percent * np.maximum(size_x, size_y)
    both = bits_x.width[x] * (1 << 32) + bits_y.width[y]
    for widths in np.unique(both[keep]).tolist():
        own = np.flatnonzero(keep & (both == widths))
        wide_x, wide_y = widths >> 32, widths & 0xFFFFFFFF
        for at in range(0, len(own), 1024):
            part = own[at:at + 1024]
            a = bits_x.folded(x[part], wide_x, min(wide_x, wide_y))
            b = bits_y.folded(y[part], wide_y, min(wide_x, wide_y))
            most = np.minimum(size_x[part] - np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64),
                              size_y[part] - np.bitwise_count(b & ~a).sum(axis=1, dtype=np.int64))
            keep[part] = 100 * most >= percent * (size_x[part] + size_y[part] - most)
    return keep


class SignatureTree:
    """A binary tree over sets in order of size."""

    def __init__(self, sizes: np.ndarray, classes: np.ndarray, signatures: list[bytes]):
        self.sizes, self.classes, self.bitmaps = sizes, classes, Bitmaps(signatures)
        bits = self.bits = self.bitmaps.least()
        # n-grams beyond one for each bit
        self.extra = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self._nodes: dict[tuple[int, int], tuple] = {}

    def node(self, low: int, high: int) -> tuple:
        """Size range, joined bitmap, most extra n-grams, and the class if all share one."""
        if (low, high) not in self._nodes:
            c = self.classes[low:high]
            self._nodes[low, high] = (
                int(self.sizes[low:high].min()), int(self.sizes[low:high].max()),
                np.bitwise_or.reduce(self.bits[low:high]), int(self.extra[low:high].max()),
                int(c[0]) if (c == c[0]).all() else None)
        return self._nodes[low, high]


def _worth(a: tuple, b: tuple, percent: int) -> bool:
    """Whether some pair below two nodes could agree and isn't in one class."""
    (low_a, high_a, bits_a, extra_a, class_a), (low_b, high_b, bits_b, extra_b, class_b) = a, b
    if class_a is not None and class_a == class_b:
        return False
    if 100 * high_a < percent * low_b or 100 * high_b < percent * low_a:
        return False
    most = int(np.bitwise_count(bits_a & bits_b).sum()) + min(extra_a, extra_b)
    return (100 + percent) * most >= percent * (low_a + low_b)


def tree_pairs(one: SignatureTree, two: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of different classes that may agree by ``percent``,
    found by walking down both trees together."""
    stack = [(0, len(one.sizes), 0, len(two.sizes))]
    while stack:
        a, b, c, d = stack.pop()
        if (one is two and d <= a) or not _worth(one.node(a, b), two.node(c, d), percent):
            continue
        if b - a <= LEAF and d - c <= LEAF:
            x, y = (z.ravel() for z in np.meshgrid(np.arange(a, b), np.arange(c, d), indexing="ij"))
            new = one.classes[x] != two.classes[y]
            if one is two:
                new &= x < y
            x, y = x[new], y[new]
            keep = _may_agree(one.sizes[x], two.sizes[y], one.bitmaps, x, two.bitmaps, y, percent)
            yield x[keep], y[keep]
        else:
            first = [(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > LEAF else [(a, b)]
            second = [(c, (c + d) // 2), ((c + d) // 2, d)] if d - c > LEAF else [(c, d)]
            stack += [(*p, *q) for p in first for q in second]


def _searched(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of each (shingle, low, high) run of rows: the pair of
    blocks ``low`` and ``high`` of one group."""
    rest = None
    for batch in (*batches, None):
        table = pa.Table.from_batches([x for x in (rest, batch) if x is not None]) if rest or batch else None
        if table is None:
            return
        table = table.combine_chunks()
        key = np.stack([table[c].to_numpy() for c in ("shingle", "low", "high")])
        new = np.flatnonzero(np.append(True, (np.diff(key) != 0).any(axis=0)))
        last = len(new) if batch is None else len(new) - 1  # the last run may go on
        if last:
            ids, sizes, classes, block = (table[c].to_numpy() for c in ("doc_id", "n_shingles", "class", "block"))
            done = int(new[last]) if last < len(new) else table.num_rows
            signatures = table["signature"][:done].to_pylist()
            found = []
            for start, stop in zip(new[:last], np.append(new[1:], table.num_rows)[:last], strict=True):
                sides = []
                for b in dict.fromkeys((int(key[1, start]), int(key[2, start]))):
                    at = start + np.flatnonzero(block[start:stop] == b)
                    at = at[np.argsort(sizes[at], kind="stable")]
                    sides.append((at, SignatureTree(sizes[at], classes[at], [signatures[i] for i in at])) if len(at) else None)
                if None not in sides:
                    (at_x, one), (at_y, two) = sides[0], sides[-1]
                    found += [(at_x[x], at_y[y]) for x, y in tree_pairs(one, two, percent)]
            if found:
                x, y = (ids[np.concatenate(z)] for z in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["src", "dst"])
        rest = table[int(new[last]):].to_batches()[0] if last < len(new) and batch is not None else None


def _true_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets agree by ``percent`` or more."""
    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(*(batch.column(c) for c in ("a", "b")), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    side = sets.select("doc_id", "shingles")
    return (pairs.join(side.toDF("src", "a"), "src").join(side.toDF("dst", "b"), "dst").select("src", "dst", "a", "b")
            .mapInArrow(agreeing, "src bigint, dst bigint"))


def _classes(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    return connected_components(ends, links).select(F.col("node").alias("doc_id"), F.col("component").alias("class"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Two documents are linked when their sets of ``n``-grams of lower-cased
    words have a Jaccard similarity of ``percent`` % or more;
    ``component_id`` is the smallest ``doc_id`` that links reach. Fewer than
    ``n`` words are one n-gram; NULL texts and texts without words have none
    and are linked with nothing. ``doc_id`` identifies a document; rows without
    it are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", text_of().alias("text")).where(F.col("doc_id").isNotNull())
    outlines = _outlines(docs, n, percent, common_shingles(docs, n)).checkpoint()
    equal = outlines.where("n_shingles > 0").groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("same_as"))
    members = outlines.select("doc_id", "n_shingles", "set_hash").join(equal, ["n_shingles", "set_hash"], "left").select(
        "doc_id", "n_shingles", F.coalesce("same_as", "doc_id").alias("same_as")).checkpoint()
    distinct = outlines.join(members.where("doc_id = same_as").select("doc_id"), "doc_id", "left_semi")
    sketches = distinct.select("doc_id", "n_shingles", "signature")

    postings = distinct.select(F.explode("prefix").alias("shingle"), "doc_id", F.col("n_shingles").cast("int").alias("size"))
    # one row per document and n-gram: even an n-gram of every document is a small part of them
    group = Window.partitionBy("shingle")
    shared = (postings.withColumn("first", F.min(F.struct("doc_id", "size")).over(group)).withColumn("last", F.max("doc_id").over(group))
              .where("first.doc_id < last").select("shingle", "doc_id", "size", "first").checkpoint())
    # bitmaps are fetched for pairs of similar size only
    alike = 100 * F.least("size", "first.size") >= percent * F.greatest("size", "first.size")

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.arange(batch.num_rows)
            keep = _may_agree(*(batch.column(c).to_numpy() for c in ("size_a", "size_b")),
                              Bitmaps(batch.column("bits_a").to_pylist()), place,
                              Bitmaps(batch.column("bits_b").to_pylist()), place, percent)
            yield batch.select(["src", "dst"]).filter(pa.array(keep))

    stars = (shared.where(F.col("first.doc_id") < F.col("doc_id")).where(alike)
             .select(F.col("first.doc_id").alias("src"), F.col("doc_id").alias("dst")).distinct()
             .join(sketches.toDF("src", "size_a", "bits_a"), "src").join(sketches.toDF("dst", "size_b", "bits_b"), "dst")
             .mapInArrow(plausible, "src bigint, dst bigint"))
    links = _checked(stars, docs, n, percent)
    classes = _classes(links)

    # groups of several classes; those with the same documents are searched once
    # sets that can agree have sizes in one band or in neighbouring ones
    band = F.floor(F.ln("size") / F.lit(math.log(100 / percent)))
    open_ = (shared.select("shingle", "doc_id", "size").join(classes, "doc_id", "left")
             .withColumn("class", F.coalesce("class", "doc_id")).withColumn("band", F.explode(F.array(band, band + 1)))
             .select(F.xxhash64("shingle", "band").alias("shingle"), "doc_id", "class"))
    several = (open_.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class").alias("a"), F.max("class").alias("b"),
                                            F.bit_xor(F.xxhash64("doc_id")).alias("who")).where("a < b")
               .groupBy("who", "n").agg(F.min("shingle").alias("shingle")).select("shingle", "n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    searched = (open_.join(several, "shingle").join(sketches, "doc_id")
                .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int")).withColumn("other", other)
                .select("shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                        "block", "doc_id", "n_shingles", "class", "signature"))
    keys = ["shingle", "low", "high"]
    pairs = (searched.repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(lambda batches: _searched(batches, percent), "src bigint, dst bigint").distinct())
    more = _checked(pairs, docs, n, percent)
    if not more.isEmpty():
        classes = _classes(links.unionByName(more))
    return members.join(classes.withColumnRenamed("doc_id", "same_as"), "same_as", "left").select(
        "doc_id", "n_shingles", F.coalesce("class", "same_as").alias("component_id"))


def _checked(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The true links among ``pairs``, by the full sets of their documents only."""
    pairs = pairs.checkpoint()
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    sets = _full_sets(docs, ends, n).checkpoint()
    return _true_links(pairs, sets, percent).checkpoint()


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without later near-duplicates: of each class the row with the
    smallest ``doc_id`` stays, with all its columns. Rows without id stay."""
    later = near_duplicates(docs, n, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")
