"""Secret scans: fixed patterns, and Markov models of characters.

Three patterns find secrets that announce themselves. Others are found by how
they are spelled: two first-order Markov models over characters, one of random
strings and one of ordinary identifiers and words, give each token of 12 or more
characters a log-likelihood ratio. Its total must reach a bound, so short tokens
need stronger evidence for each character. They are trained from labelled samples: the values that
the patterns found are random strings, the words of a bounded sample of
documents are ordinary. Pairs of
characters that were never seen keep a small chance in both.

Everything is built-in expressions. Positions of matches, which Spark's regular
expressions don't report, follow from the lengths of the matches and of the
pieces between them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.words import some_rows, text_of
from stagecraft.session import ensure_checkpoint_dir

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Tokens that the models judge: with a letter, and long enough to be told from a rare word.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}"
KINDS = ("assign", "access", "hex", "markov")
#: Characters of tokens, and so the number of alternatives after each.
ALPHABET = 67
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def pattern_spans(text: Column, pattern: str, kind: int, least: int = 0, group: int = 0) -> Column:
    """Matches as an array of (start, kind, end, value) in code points, end
    exclusive; ``least``: characters that ``group`` must have."""
    # length -1 keeps trailing empty pieces
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("v"),
                         gaps.alias("gap"))
    walked = F.aggregate(
        found, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + F.coalesce(F.length(x["m"]), F.lit(0))).alias("at"),
            F.when(F.length(x["v"]) >= least, F.concat(done["spans"], F.array(F.struct(
                (done["at"] + x["gap"]).alias("start"), F.lit(kind).alias("kind"),
                (done["at"] + x["gap"] + F.length(x["m"])).alias("end"), x["v"].alias("value")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(f"array<{SPAN}>"))


def _pairs(value: Column) -> Column:
    """Neighbouring characters."""
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: F.substring(value, i, F.lit(2)))


@dataclass
class SpellingRatio:
    """log(random / ordinary) for each pair of characters that was seen, and
    for others by their first character."""
    pairs: dict[str, float]
    others: dict[str, float]

    def score(self, value: Column) -> Column:
        """Total log-likelihood ratio of an ASCII value."""
        if not self.pairs:
            return F.lit(0.0)
        # one entry for each two ASCII characters
        table = F.split(F.lit(",".join(
            str(self.pairs.get(chr(a) + chr(b), self.others.get(chr(a), 0.0))) for a in range(128) for b in range(128))), ",").cast("array<double>")
        return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda total, i: total + F.get(
            table, F.ascii(F.substring(value, i, F.lit(1))) * 128 + F.ascii(F.substring(value, i + 1, F.lit(1)))))


def fit_spelling(random: DataFrame, ordinary: DataFrame) -> SpellingRatio:
    """Train both models; each frame has one sample per row in ``value``."""
    def counted(samples: DataFrame, name: str) -> DataFrame:
        return (samples.where(F.length("value") > 1).select(F.explode(_pairs(F.col("value"))).alias("pair"))
                .where(F.col("pair").rlike("^[A-Za-z0-9+/_.=-]{2}$")).groupBy("pair").agg(F.count("*").alias(name)))

    rows = (counted(random, "r").join(counted(ordinary, "o"), "pair", "full")
            .select("pair", F.coalesce("r", F.lit(0)).alias("r"), F.coalesce("o", F.lit(0)).alias("o")).collect())
    after: dict[str, list[int]] = {}
    for x in rows:
        total = after.setdefault(x.pair[0], [0, 0])
        total[0], total[1] = total[0] + x.r, total[1] + x.o
    # half of the random model is an even chance for every character, as the
    # samples may be of one sort (hexadecimal, say) only
    return SpellingRatio({x.pair: math.log((x.r / max(1, after[x.pair[0]][0]) + 1 / ALPHABET) / 2)
                          - math.log((x.o + 0.5) / (after[x.pair[0]][1] + 0.5 * ALPHABET))
                          for x in sorted(rows)},
                         {a: math.log(1 / ALPHABET / 2) - math.log(0.5 / (o + 0.5 * ALPHABET))
                          for a, (_, o) in sorted(after.items())})


def secret_spans(docs: DataFrame, least_ratio: float = 1.5, least_total: float = 20.0, sample_rows: int = 2000) -> DataFrame:
    """``doc_id, base, added`` for every row of ``docs``: arrays of spans
    (start, kind, end, value), kind as the place in ``KINDS``.

    ``base`` are the patterns' matches; ``added`` are tokens whose ratio is
    at least ``least_total``, and ``least_ratio`` for each pair of characters, and
    that touch no span of ``base``; the total stands for odds of e^20, well above the
    number of ordinary tokens for each secret. NULL and
    empty texts have none. About ``sample_rows`` documents, chosen by a hash of
    their id, give the ordinary words, and the secrets of as many the random
    strings; without any of either, nothing is added.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = text_of()
    none = F.array().cast(f"array<{SPAN}>")
    base = docs.select("doc_id", "text", pattern_spans(text, ASSIGN, 0, 6, 1).alias("_0"), pattern_spans(text, ACCESS, 1).alias("_1"),
                       pattern_spans(text, HEX, 2).alias("_2")).select("doc_id", "text", F.concat("_0", "_1", "_2").alias("base"))
    with_secrets = base.where(F.size("base") > 0).select("doc_id", "base").checkpoint()
    random = some_rows(with_secrets, "doc_id", sample_rows).select(F.explode("base.value").alias("value"))
    ordinary = some_rows(docs.select("doc_id", "text"), "doc_id", sample_rows).select(
        F.explode(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z0-9_-]*"), F.lit(0))).alias("value")).where(
        F.length("value") < 12)  # what is judged doesn't train
    ratio = fit_spelling(random, ordinary)

    def is_random(x: Column) -> Column:
        least = F.greatest(F.lit(least_total), least_ratio * (F.length(x["value"]) - 1))
        return (ratio.score(x["value"]) >= least) & ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))

    return base.select("doc_id", "base", pattern_spans(text, TOKEN, 3).alias("added")).select(
        "doc_id", "base", F.when(F.size("added") > 0, F.filter("added", is_random)).otherwise(none).alias("added"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", kinds[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each pattern, a SHA-256 of their list
    (kind:start:end by start) and the list of all spans."""
    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint")

    return secret_spans(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "added")).alias("spans"))
