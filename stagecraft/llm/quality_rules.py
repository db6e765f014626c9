"""Quality rules whose limits follow the data.

A document is measured by three rates: characters a word, symbols a word and the
share of its lines that repeat earlier ones. What is normal differs between
languages and sources, so there are no fixed cutoffs: each rate is summed up in
one KLL quantile sketch for every language and source, and a document is rejected
where a rate lies far outside the middle half of its group. Two fixed rules come
first: texts of a few words, and texts that mostly repeat themselves.

Sketches can be merged. Tasks build partial ones, so a source with a third of
all rows is no hot group, and a group with few documents is judged by the merged
sketches of its language, or of all documents if those are few too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.session import ensure_checkpoint_dir

#: Up to so many groups, the table of limits is sent to every task.
BROADCAST_GROUPS = 50_000
#: Runs of so many words count as repeated (a power of two).
WINDOW = 8

#: What is reported of each text.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Each rate with the least distance from the middle half that can reject.
RATES = {"word_length": 2.0, "symbols": 0.1, "dup_lines": 0.35}


def _with(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with more columns. A generator computes them once, however often
    later steps name them."""
    return rows.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def _run_hashes(runs: str, gap: int) -> Column:
    """Hashes of runs, each joined with the run that begins ``gap`` later."""
    firsts = F.slice(runs, 1, F.greatest(F.size(runs) - gap, F.lit(0)))
    return F.transform(firsts, lambda run, i: F.shiftleft(run, gap).bitwiseXOR(F.get(runs, i + gap)))


def _repeated_words(runs: str) -> Column:
    """How many words lie in runs of eight that occur twice or more."""
    places = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

    def twice(places: Column) -> Column:
        same = lambda place, i: F.coalesce(F.get(places, i)["run"] == place["run"], F.lit(False))
        return F.filter(places, lambda place, i: same(place, i - 1) | same(place, i + 1))

    starts = F.array_sort(F.transform(F.transform(F.array(places), twice)[0], lambda place: place["at"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda seen, at: F.struct(
        (at + WINDOW).alias("end"), (seen["n"] + at + WINDOW - F.greatest(seen["end"], at)).alias("n")))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered["n"]).otherwise(0)


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """``row`` (a struct of the columns ``keep``), ``lang``, ``source`` and counts
    of each text: ``n_words`` (runs of anything but ASCII white space),
    ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words`` (in runs of eight words that the text has twice or more;
    runs are compared by 64-bit hashes). A NULL text has none of them."""
    text, symbols = F.coalesce(F.col("text"), F.lit("")), "#*$%&|<>"
    rows = docs.select(F.struct(*keep).alias("row"), "lang", "source", text.alias("text"))
    rows = _with(rows, words=F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""),
                 lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))).drop("text")
    rows = _with(rows, packed=F.array_join("words", ""), runs_1=F.transform("words", lambda word: F.xxhash64(word)))
    for gap in (1, 2, 4):
        rows = _with(rows, **{f"runs_{2 * gap}": _run_hashes(f"runs_{gap}", gap)}).drop(f"runs_{gap}")
    plain = F.length("packed") - F.length(F.translate("packed", symbols, ""))
    counts = {"n_words": F.size("words"), "word_chars": F.length("packed"),
              "n_symbols": F.when(F.col("packed").rlike(f"[{symbols}]"), plain).otherwise(0),
              "n_lines": F.size("lines"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
              "n_repeat_words": _repeated_words(f"runs_{WINDOW}")}
    return rows.select("row", "lang", "source", *[value.cast("bigint").alias(name) for name, value in counts.items()])


def _rates() -> list[Column]:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return [share("word_chars", "n_words").alias("word_length"), share("n_symbols", "n_words").alias("symbols"),
            share("n_dup_lines", "n_lines").alias("dup_lines")]


def group_limits(rates: DataFrame, min_documents: int = 200, reach: float = 3.0) -> DataFrame:
    """The lowest and highest rate allowed for each ``lang`` and ``source``.

    A rate may lie beyond the middle half by ``reach`` times the width of that
    half, and at least by the distance in :data:`RATES`. Columns are ``lang,
    source`` and one struct (low, high) for each rate.
    """
    ensure_checkpoint_dir(rates.sparkSession)
    merged = lambda table, keys: table.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(rate).alias(rate) for rate in RATES])
    groups = rates.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(rate).alias(rate) for rate in RATES]).checkpoint()
    wider = [merged(groups, ["lang"]), merged(groups, [])]
    named = [table.select(*[F.col(c).alias(f"{c}_{k}") for c in table.columns]) for k, table in enumerate(wider)]
    # one row per language, then one row: both are far smaller than the groups
    groups = groups.join(named[0], F.col("lang").eqNullSafe(F.col("lang_0")), "left").join(named[1], F.lit(True), "left")

    def limits(rate: str) -> Column:
        sketch = (F.when(F.col("n") >= min_documents, F.col(rate))
                  .when(F.col("n_0") >= min_documents, F.col(f"{rate}_0")).otherwise(F.col(f"{rate}_1")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest(reach * (high - low), F.lit(RATES[rate]))
        return F.struct((low - room).alias("low"), (high + room).alias("high")).alias(f"{rate}_limits")

    return groups.select("lang", "source", *[limits(rate) for rate in RATES])


def judged(docs: DataFrame, *keep: str, min_words: int = 20, max_repeats: int = 30) -> DataFrame:
    """The rows of :func:`measured` with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or more than
    ``max_repeats`` percent of words in repeated runs; they don't count for the
    limits of their group. ``kept`` are the others whose rates lie within
    the limits. Rows without a language or source are a group like any other; rows
    that share a ``doc_id`` are judged one by one.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeats * F.col("n_words"))
    rows = measured(docs, *keep).withColumn("base_failed", base_failed).checkpoint()
    limits = group_limits(rows.where(~F.col("base_failed")).select("lang", "source", *_rates())).checkpoint()
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)  # else skewed groups are split by the join
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = reduce(Column.__and__, [rate.between(F.col(f"{name}_limits.low"), F.col(f"{name}_limits.high"))
                                     for name, rate in zip(RATES, _rates(), strict=True)])
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(False))
    return rows.join(limits, same, "left").select("row", *COUNTS, "base_failed", kept.alias("kept"))


def without_poor_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns. The texts
    are written once, beside their counts, so that they are measured once only."""
    return judged(docs, *docs.columns).where("kept").select("row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its counts and both verdicts."""
    return judged(docs, "doc_id").select("row.doc_id", *COUNTS, "base_failed", "kept")
