"""Main text of web pages by inferred wrappers.

Pages of one host are mostly filled in from templates. A page's outline is the
sequence of containers that hold its texts, with repeated groups of them once. The
outlines of a host are aligned one after another: what they share is laid over each
other, and what only some have stays as an optional part. The result is the host's
wrapper, a sequence of slots. Every page is then aligned with its wrapper, and the
texts in each slot are compared: a text that most pages with that slot have there is
a fixed part of the template (a notice, a slogan), all others are filled in.
Elements called asides that a host repeats side by side are lists of them (reader
comments), however long. What is filled in outside asides is the article.

Only outlines are shuffled, and a hash for each text. The wrappers come back by
broadcast while they are few, and by a join beyond that; the pages themselves are
read again and not moved.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Collection, Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from itertools import count, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.session import ensure_checkpoint_dir

#: Elements whose content is no text of the page.
UNREAD = "script|style|template|noscript|title|textarea|select|svg|iframe|object|button"
#: Elements that hold no article text, wherever they stand.
ASIDE = frozenset("nav footer aside menu dialog head".split())
#: Words in an element's class, id or role that say the same, unless it holds most of the page.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo sidebar comment comments "
    "notice notices cookie cookies consent menu nav navbar navigation footer breadcrumb breadcrumbs share "
    "social related newsletter subscribe popup modal masthead".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = ("article", "main")
#: Elements whose class speaks of the page, not of what they are.
WHOLE = frozenset(("html", "body", *ARTICLE))
#: Elements that an article's text is made of; they don't count for a page's outline.
FLOW = frozenset("p li ul ol dl dt dd blockquote pre h1 h2 h3 h4 h5 h6 table thead tbody tr td th figure figcaption".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{UNREAD})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

FEW_HOSTS = 50_000
#: Outlines of a host are aligned in so many groups first, then the groups' wrappers.
GROUPS = 64


class Block(NamedTuple):
    path: tuple[str, ...]       # open elements, as name.class
    text: str
    opened: tuple[int, ...]     # tells elements of the same name apart


def blocks(page: str) -> Iterator[Block]:
    """The blocks of text of a page, with character references decoded and white
    space joined. Numbers in classes and ids are left out, as they vary by page."""
    open_: list[str] = []
    opened: list[int] = []
    words: list[str] = []
    at: tuple[tuple[str, ...], tuple[int, ...]] = (), ()
    numbers = count()
    for m in _TOKEN.finditer(page):
        if m["text"] is not None:
            if not words:
                at = tuple(open_), tuple(opened)
            words.append(m["text"])
        elif m["name"] is not None:
            name = m["name"].lower()
            if name in INLINE:
                continue
            if text := " ".join(references.unescape("".join(words)).split()):
                yield Block(at[0], text, at[1])
            words = []
            if m["end"]:
                # an end closes what was left open inside; a stray one closes nothing
                last = next((i for i in range(len(open_) - 1, -1, -1) if open_[i].partition(".")[0] == name), None)
                if last is not None:
                    del open_[last:], opened[last:]
            elif name not in EMPTY and not m["more"].endswith("/"):
                if open_ and open_[-1].partition(".")[0] == name and name in ("p", "li", "td", "tr", "dt", "dd", "option"):
                    open_.pop()  # a new one ends the last
                    opened.pop()
                marks = " ".join(re.sub(r"[\d\s>]+", " ", " ".join(x.strip("\"'") for x in _NAMED.findall(m["more"]))).split())
                open_.append(f"{name}.{marks}" if marks else name)
                opened.append(next(numbers))
    if text := " ".join(references.unescape("".join(words)).split()):
        yield Block(at[0], text, at[1])


def is_marked(element: str) -> bool:
    """Whether an element's name or marks call it an aside."""
    name, _, marks = element.partition(".")
    return name not in WHOLE and (name == "form" or any(w in ASIDE_WORDS for w in re.split(r"[^a-z]+", marks.lower()) if w))


def aside_lists(page: Sequence[Block]) -> set[str]:
    """Elements whose class is an aside's, found several times side by side."""
    first: dict[tuple[int, str], int] = {}
    found = set()
    for path, _, opened in page:
        for i, element in enumerate(path):
            if "." in element and first.setdefault((opened[i - 1] if i else -1, element), opened[i]) != opened[i]:
                if any(w in ASIDE_WORDS for w in element.partition(".")[2].lower().split()):
                    found.add(">".join(path[:i + 1]))
    return found


def article_blocks(page: Sequence[Block], fixed: Collection[int] = (), lists: Collection[str] = ()) -> list[int]:
    """Numbers of the blocks outside asides; only those in <article> or <main> if there are any.

    A marked element that holds most of the page's changing text is no aside
    (``<div class="has-sidebar">``), but for a single text right inside it and for
    members of ``lists``. ``fixed`` has the numbers of texts that don't change.
    """
    found = [n for n, x in enumerate(page) if not any(e.partition(".")[0] in ASIDE for e in x.path)]
    if lists:
        found = [n for n in found if not any(">".join(page[n].path[:i]) in lists for i in range(1, len(page[n].path) + 1))] or found
    held: dict[tuple[str, ...], list[int]] = {}
    total = 0
    for n in found:
        path, size = page[n].path, len(page[n].text) if n not in fixed else 0
        total += size
        for i, element in enumerate(path, 1):
            if is_marked(element):
                inside = held.setdefault(path[:i], [0, 0])
                inside[0] += size
                inside[1] += 2 if len(path) > i else 1
    asides = {path for path, (size, texts) in held.items() if 2 * size <= total or texts < 2}
    found = [n for n in found if not any(page[n].path[:i] in asides for i in range(1, len(page[n].path) + 1))]
    return [n for n in found if any(e.partition(".")[0] in ARTICLE for e in page[n].path)] or found


def folded(sequence: Sequence[str]) -> tuple[list[str], list[int]]:
    """``sequence`` with groups that repeat right after themselves once, and where
    each of its members is now."""
    kept: list[str] = []
    members: list[list[int]] = []
    last: dict[str, int] = {}
    for n, x in enumerate(sequence):
        size = len(kept) - last.get(x, len(kept))
        last[x] = len(kept)
        kept.append(x)
        members.append([n])
        if size and kept[-2 * size:-size] == kept[-size:]:
            for i in range(len(kept) - size, len(kept)):
                members[i - size] += members[i]
                last[kept[i]] = i - size
            del kept[-size:], members[-size:]
    places = [0] * len(sequence)
    for i, here in enumerate(members):
        for n in here:
            places[n] = i
    return kept, places


def outline(page: Sequence[Block]) -> tuple[list[str], list[int]]:
    """The containers of a page's texts, repeated groups once, and the place of each block."""
    return folded([">".join(takewhile(lambda e: e.partition(".")[0] not in FLOW, x.path)) for x in page])


def _matches(wrapper: Sequence[str], other: Sequence[str]) -> list[tuple[int, int, int]]:
    return SequenceMatcher(None, wrapper, other, autojunk=False).get_matching_blocks()


def infer_wrapper(outlines: Collection[Sequence[str]]) -> list[str]:
    """Align outlines one after another, the longest first. Parts that match are
    one slot; parts that only some have are optional and keep slots of their own."""
    wrapper: list[str] = []
    for other in sorted(map(list, outlines), key=lambda x: (-len(x), x)):
        merged, i, j = [], 0, 0
        for a, b, size in _matches(wrapper, other):
            merged += [*wrapper[i:a], *other[j:b], *wrapper[a:a + size]]
            i, j = a + size, b + size
        wrapper = folded(merged)[0]
    return wrapper


@lru_cache(4096)
def _slots(wrapper: tuple[str, ...], page: tuple[str, ...]) -> list[int]:
    """The slot of each part of a page's outline."""
    slots = [-1] * len(page)
    for a, b, size in _matches(wrapper, page):
        slots[b:b + size] = range(a, a + size)
    # parts in another order than the wrapper's go to the first slot of their kind
    return [wrapper.index(x) if slot < 0 and x in wrapper else slot for slot, x in zip(slots, page, strict=True)]


def slot_texts(page: Sequence[Block], wrapper: Sequence[str]) -> list[tuple[int, int]]:
    """The slot of each block, and a key that stands for its text there."""
    parts, places = outline(page)
    slots = _slots(tuple(wrapper), tuple(parts))
    return [(slots[at], int.from_bytes(blake2b(f"{slots[at]} {x.text}".encode("utf-8", "replace"), digest_size=8).digest(), signed=True))
            for at, x in zip(places, page, strict=True)]


def main_text(page: str | None, wrapper: dict | None = None) -> str:
    """The article's blocks, one to a line. ``wrapper`` has the host's ``slots``, the
    keys of its ``fixed`` texts and its ``lists`` of asides. A page of nothing but
    fixed texts is no filled-in template and stays whole."""
    every = list(blocks(page or ""))
    known = set(wrapper["fixed"] or ()) if wrapper else ()
    fixed = {n for n, (_, key) in enumerate(slot_texts(every, wrapper["slots"])) if key in known} if known else ()
    found = article_blocks(every, fixed, wrapper["lists"] if wrapper else ())
    return "\n".join(every[n].text for n in [n for n in found if n not in fixed] or found)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Wrappers are inferred from all pages of each host; exact copies count once.
    Pages without a url share their wrapper. A NULL or empty page has an empty
    text.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    strings = pa.list_(pa.string())

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each different outline of a host, and lists of asides."""
        for batch in batches:
            rows = set()
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                if every := list(blocks(page or "")):
                    rows.add((host, tuple(outline(every)[0]), tuple(sorted(aside_lists(every)))))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], strings if i else pa.string()) for i in range(3)],
                                             ["host", "slots", "lists"])

    def inferred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [infer_wrapper(x) for x in batch.column("outlines").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(wrappers, strings), batch.column("lists")], ["host", "slots", "lists"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text of a page in its slot; key 0 stands for the slot itself."""
        for batch in batches:
            rows: list[tuple] = []
            for host, page, slots, lists in zip(*(batch.column(x).to_pylist() for x in ("host", "html", "slots", "lists")), strict=True):
                every = list(blocks(page or ""))
                texts = slot_texts(every, slots or ())
                keys = {texts[n] for n in article_blocks(every, lists=lists or ())}
                copy = hash(tuple(sorted(keys)))
                rows += [(host, slot, key, copy) for slot, key in keys | {(slot, 0) for slot, _ in keys}]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in rows], pa.int64() if i else pa.string()) for i in range(4)], ["host", "slot", "key", "copy"])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (batch.column(x).to_pylist() for x in ("html", "slots", "lists", "fixed"))
            texts = [main_text(page, {"slots": slots, "lists": lists or (), "fixed": fixed} if slots else None)
                     for page, slots, lists, fixed in zip(*parts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    form = "host string, slots array<string>, lists array<string>"
    wrappers = pages.select("host", "html").mapInArrow(outlined, form)
    for group in (F.pmod(F.hash("slots"), F.lit(GROUPS)), F.lit(0)):
        wrappers = wrappers.groupBy("host", group.alias("_group")).agg(
            F.collect_set("slots").alias("outlines"), F.array_distinct(F.flatten(F.collect_set("lists"))).alias("lists")).drop(
            "_group").mapInArrow(inferred, form)
    wrappers = wrappers.checkpoint()
    near = F.broadcast if wrappers.count() <= FEW_HOSTS else lambda x: x
    seen = (pages.select("host", "html").join(near(wrappers), "host", "left")
            .mapInArrow(compared, "host string, slot bigint, key bigint, copy bigint")
            .groupBy("host", "slot", "key").agg(F.count_distinct("copy").alias("pages")).where("pages > 2"))
    with_slot = F.max(F.when(F.col("key") == 0, F.col("pages"))).over(Window.partitionBy("host", "slot"))
    fixed = (seen.withColumn("_all", with_slot).where("key != 0 AND 2 * pages > _all")
             .groupBy("host").agg(F.collect_list("key").alias("fixed")))
    wrappers = wrappers.join(fixed, "host", "left").checkpoint()
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(near(wrappers), "host", "left").select("page_id", "url", "html", "slots", "lists", "fixed").mapInArrow(
        extracted, f"page_id {kind}, url string, text string")
