"""Scoring texts with a hierarchical Pitman-Yor language model.

A word's context is the word before it. Every context is a restaurant: a word that
follows again mostly joins a table that serves it, any other opens a table, whose
dish comes from the restaurant that all contexts share. There, a table is again
either served a known word or a new one. A text's end is one more word, and also the
word before the next text.

How many tables serve a word in each context is sampled by Gibbs sweeps: given
the shared restaurant, every context seats its words anew, and their tables are
the customers that the shared restaurant counts next. Counts of tables are
averaged over all sweeps; the predictions still add up to one.

The probability of a word that never followed its context is a factor of the
context times one of the word. As each word is followed by one token, both belong to
the word, and a text's score is a sum over its words, plus what each pair of words
that training has seen gains over that.

Pairs are dealt to parts, whose number grows with the corpus, and travel as packed
columns. The most common words, whose number has a bound, go to every task. A pair
with a rarer word is dealt by that word, so its part knows all about it. Only where
two rare words meet, the part is told about the first one. Draws depend on the pair
and the sweep alone, so a part seats its pairs again whenever it needs the tables,
and no table is ever stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.words import NOT_SPACE, Words, mixed, text_of, word_slices
from stagecraft.session import ensure_checkpoint_dir

#: Stands for the end of a text, as one more word.
END = -1
#: Stands before a rare word where all its tokens are counted.
ALONE = -2
#: Stands for a missing ``doc_id`` in packed columns.
NO_ID = -1 << 63
STRENGTH = 10.0             # of contexts
SHARED_STRENGTH = 10.0
#: Tokens that a task gathers before it deals them to parts.
GATHERED = 1 << 21
PAIRS = "part int, size int, context binary, word binary, n binary"


def seated(customers: np.ndarray, fresh: np.ndarray, discount: float, seed: np.ndarray) -> np.ndarray:
    """Sample how many tables serve each dish after ``customers`` came in turn.

    ``fresh`` is the weight of opening a table. The first customers are seated
    one by one, later ones in groups that grow with the number present. Draws
    depend on ``seed`` alone, so a repeated task gives the same tables.
    """
    tables, at, waiting = np.ones(len(customers)), 1, np.arange(len(customers))
    while len(waiting := waiting[customers[waiting] > at]):
        step = max(1, at // 4)
        group, weight = np.minimum(step, customers[waiting] - at), fresh[waiting]
        draw = mixed(seed[waiting] + np.uint64(at)) / 2.0**64
        tables[waiting] += np.floor(group * weight / (at - discount * tables[waiting] + weight) + draw)
        at += step
    return np.minimum(tables, customers)


def _pair_keys(context: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mixed(mixed(context.view(np.uint64) + np.uint64(1)) + hashes.view(np.uint64)).view(np.int64)


def _tokens(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of each token and the hash before it; each row has an end."""
    last = part.row_word[1:]
    hashes = np.insert(part.hash.view(np.int64), last, END)
    return np.insert(part.row, last, np.arange(len(last))), hashes, np.append(END, hashes[:-1])


def _counts(table: pa.Table, keys: list[str]) -> pa.Table:
    """``n`` summed by ``keys``."""
    return table.group_by(keys, use_threads=False).aggregate([("n", "sum")]).select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def _counted(texts: DataFrame, keys: list[str], most: int = 1 << 21) -> DataFrame:
    """How often each word (``hash``) occurs, or each pair of it and its ``context``.
    A task adds up all its texts before it shuffles, and no more than ``most``
    rows wait in it."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for part in word_slices(batch.column("text"), NOT_SPACE):
                _, hashes, before = _tokens(part)
                waiting.append(_counts(pa.table({"context": before, "hash": hashes, "n": np.ones(len(hashes), np.int64)}), keys))
                rows += len(waiting[-1])
                if rows > most:
                    waiting = [_counts(pa.concat_tables(waiting), keys)]
                    rows = len(waiting[0])
                    if rows > most // 2:
                        yield from waiting[0].to_batches(1 << 16)
                        waiting, rows = [], 0
        if waiting:
            yield from _counts(pa.concat_tables(waiting), keys).to_batches(1 << 16)

    return texts.mapInArrow(counted, ", ".join(f"{x} bigint" for x in [*keys, "n"])).groupBy(*keys).agg(F.sum("n").alias("n"))


@dataclass
class Shared:
    """What every task knows: totals, and the common words, the most frequent first."""
    tokens: int
    words: int
    parts: int
    hashes: np.ndarray
    counts: np.ndarray
    discount: float = 0.0
    shared_discount: float = 0.0
    totals: list[float] = field(default_factory=list)       # tables in all contexts, by sweep
    served: list[np.ndarray] = field(default_factory=list)  # tables that serve each common word
    within: list[np.ndarray] = field(default_factory=list)  # tables in the context of each

    def __post_init__(self):
        self.order = np.argsort(self.hashes)
        self.ordered = self.hashes[self.order]

    def __reduce__(self):
        """Packed, as every task reads it."""
        return _shared, (self.tokens, self.words, self.parts, self.discount, self.shared_discount, self.totals, len(self.hashes),
                         [_pack(x) for x in (self.hashes, self.counts, *self.served, *self.within)])

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of common words, and the hash of all others."""
        at, found = _find(self.ordered, hashes)
        return np.where(found, self.order[at], hashes) if len(self.order) else hashes

    def common(self, words: np.ndarray) -> np.ndarray:
        return (words >= 0) & (words < len(self.hashes))

    def part(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Pairs of common words are spread evenly, others go by their rare word."""
        key = np.where(self.common(word), np.where(self.common(context), (context << 32) + word, context), word)
        return (mixed(key.view(np.uint64) + np.uint64(1)) % np.uint64(self.parts)).astype(np.int32)

    def chance(self, tables: np.ndarray, sweep: int) -> np.ndarray:
        """Of words in the shared restaurant, by the tables that serve them."""
        return (tables - self.shared_discount) / (SHARED_STRENGTH + self.totals[sweep])

    def opening(self, tables: np.ndarray) -> np.ndarray:
        """Weights of opening one more table in contexts."""
        return STRENGTH + self.discount * tables

    def values(self, n: np.ndarray, chance: np.ndarray, opening: np.ndarray) -> np.ndarray:
        """What a word adds to a score, from its means over all sweeps."""
        return np.log10(chance) + np.log10(opening / (STRENGTH + n))

    def new(self) -> float:
        """log10 chance of any word that the corpus lacks."""
        return float(np.log10(np.mean([(SHARED_STRENGTH + self.shared_discount * self.words) / (SHARED_STRENGTH + x) for x in self.totals])))


def _find(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in an ordered array, and which keys are there at all."""
    if not len(ordered):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return at, ordered[at] == keys


def _pack(x: np.ndarray) -> bytes:
    """Numbers by their first bytes, second bytes and so on, which compress well."""
    return pa.compress(np.ascontiguousarray(x.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes | pa.Buffer, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _shared(tokens: int, words: int, parts: int, discount: float, shared_discount: float, totals: list[float],
            size: int, packed: list[bytes]) -> Shared:
    hashes, counts, *tables = (_unpacked(x, size) for x in packed)
    return Shared(tokens, words, parts, hashes, counts, discount, shared_discount, totals, tables[:len(totals)], tables[len(totals):])


def _unpack(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """Packed columns of all rows, joined."""
    sizes = rows["size"].to_pylist()
    return [np.concatenate([np.zeros(0, np.int64), *(
        _unpacked(x.as_buffer(), size) for x, size in zip(rows[name], sizes, strict=True))]) for name in names]


def _dealt(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row of packed columns for each part; ``part`` is in order."""
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, np.int64)
    return pa.RecordBatch.from_pydict({
        "part": pa.array(part[edges[:-1]], pa.int32()), "size": pa.array(np.diff(edges), pa.int32()),
        **{k: pa.array([_pack(x[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()) for k, x in columns.items()}})


def _summed(part: np.ndarray, context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair once, with the sum of its ``n``, in order of parts."""
    order = np.lexsort((word, context, part))
    part, context, word = part[order], context[order], word[order]
    first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1]))[:len(word)])
    return part[first], context[first], word[first], np.add.reduceat(n[order], first) if len(first) else n


def _gathered(batches: Iterator[pa.RecordBatch], shared: Shared) -> Iterator[tuple[np.ndarray, ...]]:
    """``doc_id``, context and word of many tokens at a time."""
    waiting, size = [], 0
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
        for part in word_slices(batch.column("text"), NOT_SPACE):
            row, hashes, _ = _tokens(part)
            word, own = shared.numbered(hashes), ids[part.first + row]
            before = np.append(shared.numbered(np.array([END])), word[:-1])
            waiting.append((own, before, word))
            size += len(word)
            if size >= GATHERED:
                yield tuple(np.concatenate(x) for x in zip(*waiting, strict=True))
                waiting, size = [], 0
    if waiting:
        yield tuple(np.concatenate(x) for x in zip(*waiting, strict=True))


def _count_pairs(docs: DataFrame, shared: Shared) -> DataFrame:
    """Packed pairs and how often each occurs; those seen once have rows of their own."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, context, word in _gathered(batches, shared):
            part, context, word, n = _summed(shared.part(context, word), context, word, np.ones(len(word), np.int64))
            yield _dealt(part, context=context, word=word, n=n)

    def merged(rows: pa.Table) -> pa.Table:
        context, word, n = _unpack(rows, "context", "word", "n")
        rare = ~shared.common(word)  # all pairs that end in one are here
        context, word, n = np.append(context, np.full(rare.sum(), ALONE)), np.append(word, word[rare]), np.append(n, n[rare])
        part, context, word, n = _summed(np.full(len(n), rows["part"][0].as_py()), context, word, n)
        pair = context != ALONE
        once = pair & (n == 1)
        rows = [_dealt(part[x], context=context[x], word=word[x], n=n[x]) for x in (once, ~once)]
        return pa.Table.from_batches(rows).append_column("once", pa.array([True] * len(rows[0]) + [False] * len(rows[1]))).append_column(
            "twice", pa.array([0] * len(rows[0]) + [int((pair & (n == 2)).sum())] * len(rows[1]), pa.int64()))

    return docs.mapInArrow(counted, PAIRS).groupBy("part").applyInArrow(merged, f"{PAIRS}, once boolean, twice bigint").checkpoint()


class Part:
    """The pairs of one part, seated as often as ``shared`` has swept, and once more if asked."""

    def __init__(self, rows: pa.Table, shared: Shared, more: bool):
        told = rows.filter(rows["told"].is_valid())
        context, word, n = _unpack(rows.filter(rows["n"].is_valid()), "context", "word", "n")
        alone, self.first = context == ALONE, len(shared.hashes)
        self.told = told["told"].to_numpy()
        opening = told["openings"].combine_chunks().flatten().to_numpy().reshape(len(told), len(shared.totals))
        self.rare = np.unique(np.append(word[alone], self.told))
        self.own = np.zeros(len(self.rare))             # tokens of rare words dealt here
        self.own[np.searchsorted(self.rare, word[alone])] = n[alone]
        self.shared, self.size = shared, self.first + len(self.rare)
        context, word, n = context[~alone], word[~alone], n[~alone]
        self.context, self.word, self.n = self.places(context)[0], self.places(word)[0], n
        again = np.flatnonzero(n > 1)
        c, w, n = self.context[again], self.word[again], n[again]
        names = np.append(shared.hashes, self.rare)
        keys = _pair_keys(names[c], names[w]).view(np.uint64)
        tables = np.ones(len(n))
        sweeps = len(shared.totals)
        self.tables, self.chance, self.opening = np.ones(len(self.n)), np.zeros(self.size), np.zeros(self.size)
        served = np.zeros(len(n))
        for k in range(sweeps + more):
            if k:
                tables = seated(n, chances[w] * openings[c], shared.discount, mixed(keys + np.uint64(k)))
            self.served, self.within = (np.bincount(x, n - tables, self.size) for x in (w, c))
            if k < sweeps:
                chances = shared.chance(np.append(shared.served[k], self.own - self.served[self.first:]), k)
                openings = shared.opening(np.append(shared.within[k], self.own - self.within[self.first:]))
                openings[self.first + np.searchsorted(self.rare, self.told)] = opening[:, k]
                self.chance += chances / sweeps
                self.opening += openings / sweeps
                served += tables / sweeps
        self.tables[again] = served

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where arrays of this part hold a word, and whether they do."""
        common, (at, found) = self.shared.common(words), _find(self.rare, words)
        return np.where(common, words, self.first + at), common | found


def _sweep(pairs: DataFrame, told: DataFrame, shared: Shared) -> DataFrame:
    """Seat all pairs once more. Customers that joined a table, by ``word``: as the dish
    (``served``) and in its context (``within``). The row of ALONE has the sum of all, and how
    many rare words have one or two dishes."""
    def seat(rows: pa.Table) -> pa.Table:
        part = Part(rows, shared, more=True)
        seen = np.flatnonzero(part.served[:part.first] + part.within[:part.first])
        told = np.unique(part.told)
        at = np.searchsorted(part.rare, told)
        dishes = (part.own - part.served[part.first:])[part.own > 0]
        return pa.table({"word": np.concatenate([seen, told, [ALONE]]),
                         "served": np.concatenate([part.served[seen], np.zeros(len(told)), [part.served.sum()]]),
                         "within": np.concatenate([part.within[seen], part.within[part.first + at] - part.own[at], [0.0]]),
                         "once": np.append(np.zeros(len(seen) + len(told), np.int64), (dishes == 1).sum()),
                         "twice": np.append(np.zeros(len(seen) + len(told), np.int64), (dishes == 2).sum())})

    sums = ("served", "within", "once", "twice")
    return (pairs.where("not once").drop("once", "twice").unionByName(told, allowMissingColumns=True)
            .groupBy("part").applyInArrow(seat, "word bigint, served double, within double, once bigint, twice bigint")
            .groupBy("word").agg(*(F.sum(x).alias(x) for x in sums)).checkpoint())


def fit_language_model(docs: DataFrame, sweeps: int = 3, common: int = 500_000,
                       contexts: int = 4_000_000) -> tuple[Shared, DataFrame]:
    """Learn from ``docs.text``. Returns what every task needs, and the packed table of
    all pairs and rare words. Up to ``common`` words are common ones. There is a part for
    each ``contexts`` tokens, and 16 at least."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.lit(0).cast("bigint").alias("doc_id"), text_of().alias("text"))
    counts = _counted(texts.select("text"), ["hash"]).persist()
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    tokens, kinds = int((sizes["n"] * sizes["words"]).sum()), int(sizes["words"].sum())
    least = int(sizes["n"][sizes["words"].cumsum() <= common].min()) if len(sizes) and sizes["words"].iloc[0] <= common else tokens + 1
    top = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("hash", "descending")])
    counts.unpersist()
    shared = Shared(tokens, kinds, max(16, tokens // contexts), top["hash"].to_numpy(), top["n"].to_numpy())

    pairs = _count_pairs(texts, shared)
    once, twice = pairs.agg(F.sum(F.when(F.col("once"), F.col("size"))), F.sum("twice")).first()
    shared.discount = _discount(once or 0, twice or 0)

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rare words before rare words: the parts of the pair and of the first word."""
        for batch in batches:
            context, word = _unpack(pa.Table.from_batches([batch]), "context", "word")
            both = ~shared.common(word) & ~shared.common(context) & (context != ALONE)
            context, word = context[both], word[both]
            yield pa.RecordBatch.from_pydict({"part": np.append(shared.part(context, word), shared.part(np.full(len(context), ALONE), context)),
                                              "told": np.append(context, context)})

    asked = pairs.select("size", "context", "word").mapInArrow(meeting, "part int, told bigint").distinct().checkpoint()
    told = asked.withColumn("openings", F.array().cast("array<double>"))
    for sweep in range(sweeps):
        sums = _sweep(pairs, told, shared)
        is_common = F.col("word").between(0, len(top) - 1)
        total = sums.where(F.col("word") == ALONE).first() or {"served": 0, "once": 0, "twice": 0}
        found = sums.where(is_common).select("word", "served", "within").toArrow()
        served, within = np.zeros(len(top)), np.zeros(len(top))
        for joined, name in ((served, "served"), (within, "within")):
            joined[found["word"].to_numpy()] = found[name].to_numpy()
        dishes = shared.counts - served
        shared.totals.append(tokens - total["served"])
        shared.shared_discount = shared.shared_discount or _discount(
            int(total["once"] + (dishes == 1).sum()), int(total["twice"] + (dishes == 2).sum()))
        shared.served.append(dishes)
        shared.within.append(shared.counts - within)
        told = told.join(sums.where(~is_common).select(F.col("word").alias("told"), "within"), "told").select(
            "part", "told", F.array_append("openings", shared.opening(-F.col("within"))).alias("openings"))
    return shared, pairs.drop("once", "twice").unionByName(told, allowMissingColumns=True)


def _discount(once: int, twice: int) -> float:
    return min(0.95, max(0.1, once / max(1, once + 2 * twice)))


def text_scores(docs: DataFrame, shared: Shared, table: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of each document.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of counting tokens with one added; for both, all words that the corpus lacks
    are one. Every text ends in one more token; a NULL or empty text is that
    token alone. Rows that share a ``doc_id`` are added up.
    """
    size, new = float(shared.tokens + shared.words + 1), shared.new()
    words = replace(shared, totals=[], served=[], within=[])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All pairs and rare words, in the order of their texts."""
        for ids, context, word in _gathered(batches, words):
            part = words.part(context, word)
            order = np.argsort(part.astype(np.uint16) if words.parts <= 1 << 16 else part, kind="stable")
            yield _dealt(part[order], context=context[order], word=word[order], doc=ids[order])

    def answered(rows: pa.Table) -> pa.Table:
        """Sums over the tokens of each text that were dealt to a part."""
        part, sums = Part(rows, shared, more=False), []
        key = part.context * part.size + part.word
        order = np.argsort(key)
        key = key[order]
        gain = np.log10(1 + (part.n - shared.discount * part.tables) / (part.chance[part.word] * part.opening[part.context]))[order]
        counts = np.append(shared.counts, part.own)
        bases, known = np.log10((counts + 1) / size), counts > 0
        values = np.full(part.size, new)
        values[known] = shared.values(counts[known], part.chance[known], part.opening[known])
        questions = rows.filter(rows["doc"].is_valid())
        for k in range(len(questions)):
            ids, context, word = _unpack(questions.slice(k, 1), "doc", "context", "word")
            (c, before), (w, found) = part.places(context), part.places(word)
            at, seen = _find(key, np.where(before & found, c * part.size + w, -1))
            found[found] = known[w[found]]
            score, plain = np.full(len(ids), new), np.full(len(ids), -np.log10(size))
            score[found], plain[found] = values[w[found]], bases[w[found]]
            score[seen] += gain[at[seen]]
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            sums.append(pa.table({"doc_id": pa.array(ids[first], mask=ids[first] == NO_ID), **{
                name: np.add.reduceat(x, first) for name, x in (("n_tokens", np.ones(len(ids), np.int64)), ("n_known", found.astype(np.int64)),
                                                                ("base_score", plain), ("score", score))}}))
        return pa.concat_tables([schema.empty_table(), *sums])

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64())])
    questions = docs.select("doc_id", text_of().alias("text")).mapInArrow(asked, "part int, size int, context binary, word binary, doc binary")
    sums = ("n_tokens", "n_known", "base_score", "score")
    return (questions.unionByName(table, allowMissingColumns=True).groupBy("part")
            .applyInArrow(answered, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
            .groupBy("doc_id").agg(*(F.sum(x).alias(x) for x in sums)))
