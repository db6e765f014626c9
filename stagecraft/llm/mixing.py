"""Mixing sources to target weights.

Words are summed per source; each source gets a share of all words by its
weight, at most ``max_rate`` times what it has, and what that leaves over goes
to the other sources by weight. Target over size is the source's repetition
rate: every document is taken floor(rate) times, and once more if a hash of
its id and a seed, read as a number from 0 to 1, is below the rest. A few long
documents can carry a small source far off its target, so every source tries
several seeds and keeps the one that comes nearest.

Only sums per source are shuffled, with partial sums first, so a source with
a third of all rows costs no more than others. The table of targets is broadcast
while it is short, and joined with skewed sources split beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.words import text_of
from stagecraft.operators.numbering import global_row_number
from stagecraft.session import ensure_checkpoint_dir

#: Up to so many sources, the table of targets is sent to every task.
BROADCAST_SOURCES = 50_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_rate: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    ``weights`` are dealt to the sources in code point order, over and over;
    rows without a source are one more source, the last.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    sources = (global_row_number(sources, [F.col("source").isNull(), F.col("source")], "place")
               .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[place])
               .withColumn("most", max_rate * F.col("source_size")).drop("place").checkpoint())
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    # raise the words per weight until no source is above its most
    level, before = (total / weight if total else 0.0), None
    while level != before:
        full = F.col("most") < level * F.col("weight")
        held, free = sources.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                 F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        level, before = (max(level, (total - held) / free) if free else level), level
    return sources.select("source", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def _copies(seed: Column) -> Column:
    """How often a document is taken, by its source's rate."""
    rate = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(seed, "doc_id"), F.lit(1 << 50)) / F.lit(float(1 << 50))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mixture(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_rate: float = 3.0,
            seeds: int = 16) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and
    ``mix_copies``: how often the mix takes each row.

    Needs ``doc_id, text, source``. Empty and NULL texts have size 0. Rows that
    share a ``doc_id`` are taken alike. Running it again gives the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, max_rate).select(
        F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target")).checkpoint()
    few = targets.count() <= BROADCAST_SOURCES
    spread = F.broadcast if few else (lambda table: table)  # else skewed sources are split by the join
    same = F.col("source").eqNullSafe(F.col("mix_source"))
    taken = sizes.join(spread(targets), same).groupBy("mix_source", "mix_target").agg(
        *[F.sum(F.col("size") * _copies(F.lit(k))).alias(f"_{k}") for k in range(seeds)])
    tries = F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("mix_target")).alias("off"), F.lit(k).alias("seed"))
                      for k in range(seeds)])
    best = taken.select(F.col("mix_source").alias("_source"), F.array_min(tries)["seed"].alias("_seed"))
    sources = targets.join(best, F.col("mix_source").eqNullSafe(F.col("_source"))).drop("_source")
    return (docs.withColumn("mix_size", word_count(F.col("text"))).join(spread(sources), same)
            .withColumn("mix_copies", _copies(F.col("_seed"))).drop("mix_source", "_seed"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_rate: float = 3.0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    # each row is kept whole, so that its columns may have any names
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    taken = mixture(rows, weights, max_rate).where(F.col("mix_copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select("row.*")


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words
    that the mix takes from it, repeats counted."""
    return mixture(docs.select("doc_id", text_of().alias("text"), "source")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
