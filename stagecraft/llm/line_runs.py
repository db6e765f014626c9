"""Line dedup: delete later copies of repeated runs of lines.

The documents are sequences of line ids. Distributed prefix doubling names
every run of 1, 2, 4, ... lines by the place where it first occurs: the runs of
2n lines are the pairs of neighbouring runs of n. That orders the suffixes of
all documents by their first lines, and the places that share a name are an
interval of that suffix array with a common prefix of so many lines. A run of any
other length is told by the names of its first and its last 2^k lines, which
overlap.

A maximal repeated run goes if it has enough words. Each of its lines then lies in
a short piece of it: the fewest lines with enough words from some line on, or up
to some line. So only these pieces are looked up, two at most for each line, and
the rounds end with the longest of them.

Names come from grouped minima (partial ones first), so a line that fills a
third of all rows is no hot group; joining names back to places leaves one row
per name on one side, and Spark splits the other where it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm.mixing import word_count
from stagecraft.session import ensure_checkpoint_dir

_DOC = ["doc_id", "text_hash"]


def _named(places: DataFrame, keys: list[str], drop: bool = True) -> DataFrame:
    """Places whose ``keys`` occur more than once, with ``name``: the first."""
    first = (places.groupBy(*keys).agg(F.min(F.struct(*_DOC, "line")).alias("name"), F.count("*").alias("_n"))
             .where("_n > 1").drop("_n"))
    named = places.join(first, keys)
    return named.drop(*keys) if drop else named


def _pieces(runs: DataFrame, min_words: int) -> DataFrame:
    """The fewest neighbouring lines with ``min_words`` words from each line on and
    up to each line: where they begin and their number ``size``."""
    in_order = Window.partitionBy(*_DOC).orderBy("line")
    stretch = Window.partitionBy(*_DOC, "_stretch")  # no line missing in between
    lines = (runs.dropDuplicates([*_DOC, "line"]).select(*_DOC, "line", "words")
             .withColumn("_stretch", F.col("line") - F.row_number().over(in_order))
             .withColumn("_upto", F.sum("words").over(stretch.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_before", F.col("_upto") - F.col("words")))
    ahead = stretch.orderBy("_before").rangeBetween(0, min_words - 1)
    behind = stretch.orderBy("_upto").rangeBetween(1 - min_words, 0)
    found = (lines.withColumn("_last", F.max(F.struct("line", "_upto")).over(ahead))
             .withColumn("_first", F.min(F.struct("line", "_before")).over(behind)))
    piece = lambda first, last, words: F.when(words >= min_words, F.struct(
        first.alias("line"), (last - first + 1).alias("size")))
    both = F.array_distinct(F.array_compact(F.array(
        piece(F.col("line"), F.col("_last.line"), F.col("_last._upto") - F.col("_before")),
        piece(F.col("_first.line"), F.col("line"), F.col("_upto") - F.col("_first._before")))))
    return found.select(*_DOC, F.inline(both)).distinct()


def repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``doc_id, text_hash, line`` (from 0) of every line to delete.

    A line goes if it lies in a run of lines, however many, that has at least
    ``min_words`` words and also starts earlier (smaller ``doc_id``, or further
    up in the same document).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = (docs.where(F.col("text").isNotNull())
             .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "_text"))
             .select(*_DOC, "line", word_count(F.col("_text")).alias("words"),
                     F.xxhash64("_text").alias("_a"), F.hash("_text").alias("_b")))
    runs, n, found = _named(lines, ["_a", "_b"]).checkpoint(), 1, None
    pieces = _pieces(runs, min_words).checkpoint()
    longest = pieces.agg(F.max("size")).first()[0] or 0
    while True:
        here = pieces.where(F.col("size").between(n, 2 * n - 1))
        named = runs.select(*_DOC, "line", "name").dropDuplicates([*_DOC, "line"])
        here = here.join(named.withColumnRenamed("name", "_a"), [*_DOC, "line"])
        if n > 1:
            ends = named.select(*_DOC, F.col("line").alias("_end"), F.col("name").alias("_b"))
            here = here.withColumn("_end", F.col("line") + F.col("size") - n).join(ends, [*_DOC, "_end"]).drop("_end")
        else:
            here = here.withColumn("_b", F.col("_a"))
        copies = (_named(here, ["size", "_a", "_b"], drop=False).where(F.struct(*_DOC, "line") > F.col("name"))
                  .select(*_DOC, F.explode(F.sequence("line", F.col("line") + F.col("size") - 1)).alias("line")))
        found = copies if found is None else found.unionByName(copies)
        if longest < 2 * n:
            return found.distinct()
        after = Window.partitionBy(*_DOC).orderBy("line").rangeBetween(n, n)
        pairs = (runs.withColumn("_next", F.max("name").over(after)).where(F.col("_next").isNotNull())
                 .select(*_DOC, "line", F.col("name").alias("_a"), F.col("_next").alias("_b")))
        runs, n = _named(pairs, ["_a", "_b"]).checkpoint(), 2 * n


def without_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``docs`` with the lines of :func:`repeated_lines` cut from ``text``.

    Other columns stay as they are, but for ``n_chars``, if there is one, which
    is the new text's length. A document of which no line is left goes; NULL and
    empty texts have nothing to delete and stay. Rows that are equal in
    ``doc_id`` and ``text`` are one document: they are cut alike.
    """
    cut = repeated_lines(docs, min_words).groupBy(*_DOC).agg(F.collect_list("line").alias("_cut")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_cut")
    # the row is kept whole, so that its columns may have any names
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash"))
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_cut"))
    kept = rows.join(cut, same, "left").withColumn("_left", F.when(F.col("_cut").isNotNull(), left)).where(
        F.col("_left").isNull() | (F.size("_left") > 0))
    text = F.when(F.col("_left").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform("_left", lambda i: F.get(lines, i)), "\n"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_left").isNull(), F.col("row.n_chars")).otherwise(
            F.length(text).cast(docs.schema["n_chars"].dataType))
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def line_report(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Documents that lose lines: ``doc_id``, the number of lines deleted and
    their numbers from 0, in order."""
    return (repeated_lines(docs, min_words).groupBy(*_DOC).agg(F.array_sort(F.collect_list("line")).alias("lines"))
            .select("doc_id", F.size("lines").cast("bigint").alias("n_deleted"), "lines"))
