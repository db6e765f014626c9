"""Quality rules, periodic runs and ranked search against plain versions, on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagecraft.llm import periodic_runs, quality_rules, ranked_search

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, words string"
SYLLABLES = ["ka", "lo", "mi", "tu", "re", "na", "so", "vi"]


def made_texts():
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice(SYLLABLES) for _ in range(rnd.randint(1, 4)))
    texts = ["\n".join(" ".join(word() for _ in range(rnd.randint(3, 40))) for _ in range(rnd.randint(2, 6)))
             for _ in range(300)]
    phrase = " ".join(word() for _ in range(11))
    texts += [None, "", " \n\t\n", "one", "ha " * 400_000, f"{phrase} " * 4, f"start {phrase} middle {phrase} end",
              "Ünï çödé " * 13, "#* $% " * 30, texts[0], texts[0].upper(), "same line of a few words\n" * 12]
    return [(i % 305, t, None if i % 50 == 0 else "xx", "hot" if i % 3 else f"s{i % 7}", "clash", "clash")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_texts(), SCHEMA).repartition(3).checkpoint()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_quality_counts(docs):
    want = []
    for i, text, *_ in made_texts():
        words, at, hit = split(text), {}, set()
        for k in range(len(words) - 7):
            at.setdefault(tuple(words[k:k + 8]), []).append(k)
        for places in at.values():
            if len(places) > 1:
                hit.update(k + j for k in places for j in range(8))
        lines = [line for line in (text or "").split("\n") if split(line)]
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), len(hit), len(words) < 20 or 100 * len(hit) > 30 * len(words)))
    got = quality_rules.quality_report(docs)
    assert bag(got.drop("kept").collect()) == bag(want)
    assert got.where("kept and base_failed").isEmpty()


def test_quality_limits_follow_the_source(spark):
    """A rate that is normal in one source rejects a text in another."""
    plain, marked = "some plain words " * 8, "some # words " * 8
    texts = {"prose": plain, "code": marked}
    rows = [(i, " ".join(f"{w}{i * k % 307}" for k, w in enumerate(texts[source].split())), "xx", source)
            for i in range(1, 301) for source in texts]
    rows += [(1000, rows[1][1], "xx", "prose"), (1001, rows[1][1], "xx", "tiny"), (1002, rows[0][1], "xx", "prose")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    got = {(r.doc_id, r.kept) for r in quality_rules.quality_report(docs).where("doc_id >= 1000").collect()}
    assert {(1000, False), (1002, True)} <= got
    kept = quality_rules.without_poor_texts(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 1000").isEmpty()
    assert kept.where("doc_id <= 300").count() == 600


def plain_runs(words, shortest=24, periods=3):
    n, runs = len(words), {}
    for q in range(1, n // periods + 1):
        i = 0
        while i < n - q:
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(shortest, periods * q):
                runs.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in runs.items())


def test_periodic_runs_of_nested_repeats(spark):
    rnd, texts = random.Random(1), []
    for _ in range(250):
        few, words = rnd.choice([1, 2, 3, 1000]), []
        for _ in range(rnd.randint(0, 4)):
            block = [str(rnd.randrange(few)) for _ in range(rnd.randint(1, 50))]
            if rnd.random() < 0.4:
                block = block[:4] * rnd.randint(1, 9) + block
            words += (block * 6)[:rnd.randint(1, 5 * len(block))]
        texts.append(" \n".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic_runs.periodic_runs(docs, "doc_id").collect()}
    assert got == {i: plain_runs(split(t)) for i, t in enumerate(texts)}
    assert sum(map(len, got.values())) > 100


def test_periodic_runs_of_odd_rows(docs):
    long = "ha " * 400_000
    got = periodic_runs.periodic_runs(docs, "doc_id", "words")
    assert got.columns == ["doc_id", "words", "n_words", "runs", "collapsed"]
    found = {(r.doc_id, r.collapsed, tuple(map(tuple, r.runs))) for r in got.where(F.size("runs") > 0).collect()}
    ids = {t: i for i, t, *_ in made_texts()}
    assert (ids[long], "ha", ((0, 400_000, 1),)) in found
    assert {i for i, *_ in found} == {i for i, t, *_ in made_texts() if t != long and plain_runs(split(t))} | {ids[long]}
    none = periodic_runs.run_report(docs.where("text is null or text = ''")).first()
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                              re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


@pytest.mark.parametrize("block_terms", [1_000_000, 40])
def test_ranked_search(spark, docs, block_terms):
    texts = [t for _, t, *_ in made_texts()]
    items = [(1, texts[3][:90]), (2, texts[3][:150]), (2, texts[3][:150]), (3, "ha HA çödé"), (4, None), (5, "?!"),
             (None, texts[8]), (7, "unknownterm")] + [(10 + i, texts[i][:60] + " ka lo mi") for i in range(20)]
    rows = [(i, terms(t)) for i, t, *_ in made_texts()]
    n_docs, n_terms = sum(1 for _, c in rows if c), sum(sum(c.values()) for _, c in rows)
    having = Counter(t for _, c in rows for t in c)
    want = []
    for item, text in items:
        scores = []
        for i, held in rows:
            if held:
                damp = 25 + 75 * sum(held.values()) * n_docs // n_terms
                scores.append((-sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                                    * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * damp))
                                    for t, n in terms(text).items()), i))
        want += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0])[:10])]
    table = spark.createDataFrame(items, "item_id bigint, text string").withColumn("doc_id", F.lit("clash"))
    got = ranked_search.ranked_search(docs, table, block_terms=block_terms)
    assert bag(got.collect()) == bag(want)


def test_empty_tables(docs):
    empty, items = docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text")
    assert quality_rules.quality_report(empty).isEmpty()
    assert periodic_runs.run_report(empty).isEmpty()
    assert ranked_search.ranked_search(empty, items).isEmpty()
    assert ranked_search.ranked_search(docs, items.limit(0)).isEmpty()
