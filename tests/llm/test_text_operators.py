"""Text operators against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagecraft.llm import (decontaminate, language_model, line_runs, mixing, near_duplicates, neighbours,
                            repeated_strings, secrets, toxicity, wrappers)

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "so", "vi", "pe", "du", "x")]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n int, hash string"


def made_texts() -> list[tuple]:
    rnd = random.Random(4)
    say = lambda n: " ".join(rnd.choice(WORDS) for _ in range(n))
    shared, texts = say(40), []
    for i in range(60):
        texts.append("\n".join([say(rnd.randint(5, 60)), shared if i % 4 == 0 else say(12), say(rnd.randint(0, 9))]))
    texts += [texts[3], texts[3] + " more", texts[5].upper(), None, "", " \n\n ", "one", "ha " * 3000, "Ünï çödé " * 20]
    return [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), 1, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_texts(), SCHEMA).repartition(3).checkpoint()


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_near_duplicates(spark, docs):
    sets = {}
    for i, text, *_ in made_texts():
        w = words(text)
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 4, 85).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    kept = near_duplicates.one_of_each(docs, 4, 85)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in label if label[i] == i}


def test_repeated_strings(docs):
    seen, want = set(), {}
    for i, text, *_ in made_texts():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"x" * 100
            seen.add(data[k:k + 100])
        want[i] = bytes(b for b, x in zip(data, gone, strict=True) if not x)
    got = repeated_strings.without_repeated_strings(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want


def test_line_runs(docs):
    seen, gone = set(), {i: set() for i, *_ in made_texts()}
    for n in range(1, 5):
        for i, text, *_ in made_texts():
            lines = text.split("\n") if text is not None else []
            for k in range(len(lines) - n + 1):
                run = tuple(lines[k:k + n])
                if run in seen and sum(len(words(x)) for x in run) >= 10:
                    gone[i] |= set(range(k, k + n))
                seen.add(run)
    assert {r.doc_id: set(r.lines) for r in line_runs.line_report(docs).collect()} == {i: x for i, x in gone.items() if x}
    left = {r.doc_id: r.text for r in line_runs.without_repeated_lines(docs).collect()}
    assert left[63] is None and left[64] == "" and 60 not in left


def test_line_runs_of_any_length(spark):
    """Runs of short lines, blank ones among them, of every length and in every place."""
    rnd, pool = random.Random(6), ["", " ", "one", "two words", "now three words", "a b c d", "x" + " y" * 11]
    block = [rnd.choice(pool[:6]) + f" {i}" * (i % 3) for i in range(25)]
    texts = []
    for i in range(80):
        lines = [rnd.choice(pool[:6]) + f" {rnd.randrange(60)}" for _ in range(rnd.randint(0, 8))]
        at = rnd.randrange(24)
        texts.append("\n".join(lines + block[at:at + rnd.randint(1, 25)] + lines[:3] + ([pool[6]] if i % 9 == 0 else [])))
    gone, seen = {i: set() for i in range(80)}, set()
    for i, text in enumerate(texts):
        lines = text.split("\n")
        for k in range(len(lines)):
            for end in range(k + 1, len(lines) + 1):
                run = tuple(lines[k:end])
                if run in seen and sum(len(x.split()) for x in run) >= 10:
                    gone[i] |= set(range(k, end))
                seen.add(run)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    assert {r.doc_id: set(r.lines) for r in line_runs.line_report(docs).collect()} == {i: x for i, x in gone.items() if x}


def test_columns_may_have_any_names(docs):
    odd = docs.select("*", *[F.lit(1).alias(c) for c in ("_id", "_cut", "_left", "_seed", "mix_source", "mix_target", "row", "matches")])
    for kept in (line_runs.without_repeated_lines(odd), mixing.mixed_documents(odd), near_duplicates.one_of_each(odd)):
        assert kept.columns == odd.columns and not kept.isEmpty()


def test_repeated_ids_are_rows_of_their_own(spark):
    passage = " ".join(WORDS[:12])
    docs = spark.createDataFrame([(1, passage), (1, "clean"), (1, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, passage), (7, passage), (8, "clean")], "item_id bigint, text string")
    for block_chars in (10, 8_000_000):
        got = decontaminate.verbatim_matches(docs, items, block_chars=block_chars).collect()
        assert sorted(sum(m.n_words for m in r.matches) for r in got) == [0, 1, 12]


def test_decontamination(spark, docs):
    texts = [t for _, t, *_ in made_texts()]
    items = [(1, " ".join(texts[7].split()[3:20])), (2, "one"), (3, None), (4, "nothing of this is there at all in any of them")]
    got = {r.doc_id: r for r in decontaminate.contamination_report(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert got[7].contaminated and got[7].n_hit == 17 and got[66].n_hit == 1
    assert got[66].items_sha256 == hashlib.sha256(b"2").hexdigest()
    assert not got[63].contaminated and got[63].n_words == 0
    blocks = decontaminate.verbatim_matches(docs, spark.createDataFrame(items, "item_id bigint, text string"), block_chars=40)
    assert {r.doc_id for r in blocks.where(F.size("matches") > 0).collect()} == {i for i, r in got.items() if r.contaminated}


def test_mixing(docs):
    rows = mixing.mixture_report(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(words(t)) for i, t, *_ in made_texts()}
    sources = {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in sources) == pytest.approx(sum(s for s, _ in sources))
    assert all(t <= 3 * s + 1e-6 for s, t in sources) and all(r.taken <= 3 * r.size for r in rows)
    assert sorted(mixing.mixture_report(docs).collect()) == sorted(rows)


def test_secrets(spark):
    rows = [(1, 'x password = "abc12345" tokén: ab'), (2, None), (3, "id AKIA" + "Q7" * 8 + " " + "0a" * 12)]  # made-up secrets
    got = {r.doc_id: r.spans for r in secrets.secret_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: "assign:2:22", 2: "", 3: "access:3:23,hex:24:48"}


def test_random_strings_are_found_by_spelling(spark):
    # made-up secrets: no pattern finds those of documents 0 to 2
    made = ["x7Kq9ZtR2mWv", "QzXvKjWqPfGhTbNd", "qJ4vZx8KwP1gTf6Y"]
    plain = [f"{c.upper()}ation" for c in string.ascii_lowercase] + [f"{c}ander{i % 10}st" for i, c in enumerate(string.ascii_lowercase)]
    plain += ["Misunderstandation", "ationstandander"]
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(plain, k=400) + [made[i] if i < 3 else "password=" + "%032x" % rng.getrandbits(128)])) for i in range(60)]
    got = {r.doc_id: [x.value for x in r.added] for r in secrets.secret_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {i: made[i:i + 1] if i < 3 else [] for i in range(60)}


def test_toxicity_learns_insults(spark):
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choice(WORDS) for _ in range(30)) + (" grumblefool" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    machine = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 200)
    got = toxicity.toxicity_scores(docs, machine).where("doc_id >= 200").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in got)
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.without_toxic(docs, nothing).count() == 400


def test_language_model_beats_counting(docs):
    model, table = language_model.fit_language_model(docs.where("doc_id % 5 != 0"))
    held = language_model.text_scores(docs.where("doc_id % 5 = 0"), model, table).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
    empty = language_model.text_scores(docs.where("doc_id = 63"), model, table).first()
    assert empty.n_tokens == 1 and empty.score < 0


def test_language_model_counts_like_a_plain_loop(spark):
    texts = [(1, "A b  a"), (2, None), (3, ""), (4, "b\tb É é"), (5, "new A " + "b " * 50), (5, "É")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")

    def tokens(text):
        # lower-case A-Z only; every text ends in one more token
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    counts = Counter(t for i, text in texts if i < 5 for t in tokens(text))
    size, want = sum(counts.values()) + len(counts) + 1, {}
    for i, text in texts:
        n, known, base = want.get(i, (0, 0, 0.0))
        found = tokens(text)
        want[i] = (n + len(found), known + sum(t in counts for t in found), base + sum(math.log10((counts[t] + 1) / size) for t in found))
    # with few contexts of their own and few common words, most counts come by the joined table
    for limits in ({}, {"common": 5, "contexts": 4}):
        got = language_model.text_scores(docs, *language_model.fit_language_model(docs.where("doc_id < 5"), **limits)).collect()
        assert {r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 9)) for r in got} == {
            i: (n, known, round(base, 9)) for i, (n, known, base) in want.items()}


def test_language_model_knows_word_order(spark):
    rng = random.Random(3)
    follows = {w: rng.sample(WORDS, 2) for w in WORDS}  # each word has two that may come next

    def fluent():
        text = [rng.choice(WORDS)]
        while len(text) < 60:
            text.append(rng.choice(follows[text[-1]]))
        return text

    train = spark.createDataFrame([(i, " ".join(fluent())) for i in range(200)], "doc_id bigint, text string")
    texts = [fluent() for _ in range(20)]
    held = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(100 + i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(texts)]
    scores = {r.doc_id: r.score for r in language_model.text_scores(
        spark.createDataFrame(held, "doc_id bigint, text string"), *language_model.fit_language_model(train)).collect()}
    assert all(scores[i] > scores[100 + i] + 20 for i in range(20))


def test_rare_words_are_contexts_too(spark):
    """Each of many words is followed by a partner of its own, and all are equally rare."""
    train = spark.createDataFrame([(i, " ".join(f"a{k} b{k}" for k in range(i, i + 40))) for i in range(0, 8000, 20)], "doc_id bigint, text string")
    held = spark.createDataFrame([(1, "a5000 b5000"), (2, "a5000 b6000")], "doc_id bigint, text string")
    for limits in ({}, {"common": 5, "contexts": 4}):
        scores = {r.doc_id: r.score for r in language_model.text_scores(held, *language_model.fit_language_model(train, **limits)).collect()}
        assert scores[1] > scores[2] + 2


def test_pairs_are_stored_in_parts(spark):
    """The table has a few rows for each part, not one for each pair; scores don't depend on which words are common."""
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(100))) for i in range(100)], "doc_id bigint, text string")
    scores = []
    for common in (500_000, 20, 0):
        model, table = language_model.fit_language_model(docs.where("doc_id < 80"), common=common)
        assert common < 500_000 or table.count() <= 2 * model.parts
        scores.append({r.doc_id: round(r.score, 6) for r in language_model.text_scores(docs, model, table).collect()})
    assert scores[0] == scores[1] == scores[2]


def test_language_model_chances_add_up(spark):
    train = spark.createDataFrame([(1, "a b a b a c"), (2, "a b b c a")], "doc_id bigint, text string")
    model, table = language_model.fit_language_model(train)
    texts = ["", "a", "b", "c", "new"]
    ends = {t: 10 ** r.score for t, r in zip(texts, language_model.text_scores(spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"), model, table).orderBy("doc_id").collect(), strict=True)}
    # texts of up to one word are some of all texts
    assert 0 < sum(ends.values()) < 1


def test_nearest_vectors(spark):
    rnd = random.Random(2)
    rows = [(i, [rnd.gauss(0, 1) for _ in range(8)]) for i in range(300)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    rows += [(i, rows[40][1]) for i in range(400, 440)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    good = {r.vec_id: r.embedding for r in table.collect() if r.vec_id < 900}
    hits = 0
    for q in (i for i in good if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(good[q], v, strict=True)), i) for i, v in good.items() if i != q)[:5]
        hits += len({i for _, i in best} & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 5 * sum(i % 20 == 0 for i in good)


def test_equal_scores_go_to_the_smallest_ids(spark):
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [1.0, float(i), float(-i)]) for i in range(1, 47)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") == 0, k=5)
    assert [r.vec_id for r in got.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_page_text(spark):
    page = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1>'
            '<p>First  <b>line</b>.<p>Second<script>var x="</p>";</script></article><footer>&copy; us</footer></body></html>')
    rows = [(1, "http://a.org/1", page), (2, None, None), (3, "http://a.org/2", page.replace("First", "Other")), (4, "x", "")]
    got = {r.page_id: r.text for r in wrappers.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {1: "A & B\nFirst line.\nSecond", 2: "", 3: "A & B\nOther line.\nSecond", 4: ""}


def page_rows(spark, pages):
    rows = [(i, f"http://a.org/{i}", html) for i, html in enumerate(pages)]
    return {r.page_id: r.text for r in wrappers.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}


def test_fixed_texts_inside_articles(spark):
    often = [f"<body><article><p>Story {i}</p><p>Read us daily!</p></article></body>" for i in range(20)]
    seldom = [f"<body><article><div class='x'><p>Recipe {i}</p><p>Cook with care.</p></div></article></body>" for i in range(4)]
    got = page_rows(spark, often + seldom)
    assert got == {i: f"Story {i}" if i < 20 else f"Recipe {i - 20}" for i in range(24)}


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><article>{}</article></body>',
    '<body><article class="comments-open">{}</article></body>',
    '<body><div class="has-sidebar">{}<div class="sidebar">Other</div></div></body>',
    '<body><div class="ad">Buy</div>{}</body>'])
def test_whole_articles_stay(page):
    parts = '<h1>Heading</h1><div class="lead">The lead</div><div class="text"><p>The long text of the story</p></div>'
    assert wrappers.main_text(page.format(parts)) == "Heading\nThe lead\nThe long text of the story"


def test_wrappers_align_optional_and_repeated_parts():
    pages = [["top", "item", "end"], ["top", "notice", "item", "end"], ["top", "item", "more", "end"]]
    assert wrappers.infer_wrapper(pages) == ["top", "notice", "item", "more", "end"]
    assert wrappers.folded(["a", "b", "c", "b", "c", "c", "b", "c", "d"]) == (["a", "b", "c", "d"], [0, 1, 2, 1, 2, 2, 1, 2, 3])


def test_long_comments_go(spark):
    """Made-up readers' comments, longer than the article; one page has a single one."""
    comment = "<{0} class='comment' id='c{1}'><p>" + "I think so too. " * 20 + "{1}</p></{0}>"
    for element in ("div", "article"):
        pages = [f"<body><div class='post' id='p{i}'><h1>Title {i}</h1><p>Story {i}</p><div id='n{i}'>Ask us {'' if i else 0}</div></div>"
                 + "".join(comment.format(element, 10 * i + k) for k in range(i + 1)) + "</body>" for i in range(5)]
        # the notice is fixed although its element has another id on each page
        assert page_rows(spark, pages) == {i: f"Title {i}\nStory {i}" + ("" if i else "\nAsk us 0") for i in range(5)}


def test_copies_of_a_page_stay(spark):
    assert page_rows(spark, ["<article><h1>A</h1><p>Same text</p></article>"] * 5) == dict.fromkeys(range(5), "A\nSame text")


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_strings.string_report(none).count() == 0
    assert line_runs.without_repeated_lines(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert secrets.secret_report(none).count() == 0
    model, table = language_model.fit_language_model(none)
    assert language_model.text_scores(none, model, table).count() == 0
