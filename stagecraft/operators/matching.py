"""Keyword matching between a table of texts and a table of keywords.

Both are semi-joins: a row is kept once however many keywords it matches.
Literal matching is an equality hash join on substrings. LIKE patterns have
no equality form, so an equality join on a few characters that a text must hold
finds each pattern's candidates first; only those are matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many literal characters of a pattern, at most, find its candidates.
INDEXED = 3


def _substrings(text: Column, n: int) -> Column:
    """All substrings of ``n`` characters; of a shorter text, the text itself."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - F.lit(n - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, n))


def contains_any(df: DataFrame, column: str, keywords: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Rows of ``df`` whose ``column`` contains a keyword as a literal,
    case-sensitive substring. NULL and empty keywords match nothing.

    Planned as a hash semi-join, not a nested loop: each text emits its
    substrings of every distinct keyword length and those are joined to the
    keywords on equality. The set of lengths (collected to the driver) is
    bounded by the longest text, and a text of n characters emits at most n
    substrings per length.
    """
    kw = (keywords.select(F.col(keyword_col).alias("_kw"))
          .where(F.col("_kw").isNotNull() & (F.length("_kw") > 0)).distinct())
    lengths = sorted(r[0] for r in kw.select(F.length("_kw")).distinct().collect())
    if not lengths:
        return df.limit(0)
    pieces = F.flatten(F.array(*[_substrings(F.col(column), n) for n in lengths]))
    # a match depends only on the text: find matching texts, then keep rows by text
    matched = (df.select(column).distinct()
               .select(column, F.explode(F.array_distinct(pieces)).alias("_kw"))
               .join(kw, "_kw", "left_semi").select(column).distinct())
    return df.join(matched, column, "left_semi")


def like_any(df: DataFrame, column: str, keywords: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Rows of ``df`` whose whole ``column`` matches ``'%' || keyword || '%'``
    as a LIKE pattern ('_' one character, '%' any run; no escape character).
    NULL keywords match nothing.

    A match holds the pattern's longest stretch without wildcards. So different
    texts emit their short substrings, which are joined to the first characters of
    those stretches on equality, and LIKE decides on the pairs found. Patterns of
    wildcards alone only ask for a number of characters.
    """
    stretches = F.transform(F.split("_kw", "[%_]"), lambda x: F.struct(F.length(x).alias("n"), x.alias("x")))
    kw = (keywords.select(F.col(keyword_col).alias("_kw")).where(F.col("_kw").isNotNull()).distinct()
          .withColumn("_part", F.substring(F.array_max(stretches)["x"], 1, INDEXED)))
    texts = df.select(F.col(column).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    parts = F.array_distinct(F.flatten(F.array(*[_substrings(F.col("_text"), n + 1) for n in range(INDEXED)])))
    # no escape character: every character but '%' and '_' matches itself
    like = F.like(F.col("_text"), F.concat(F.lit("%"), "_kw", F.lit("%")), F.lit("\u0001"))
    found = texts.select("_text", F.explode(parts).alias("_part")).join(kw.where("_part != ''"), "_part").where(like)
    least = kw.where("_part = ''").agg(F.min(F.length(F.replace("_kw", F.lit("%"), F.lit(""))))).first()[0]
    long_enough = texts.where(F.length("_text") >= F.lit(least))
    matched = found.select("_text").unionByName(long_enough).distinct()
    return df.join(matched, df[column] == matched["_text"], "left_semi")
