"""Main text of web pages: markup first, repetition within the host second.

A page is read as a stream of text blocks.  Markup settles most of them:
navigation, footers, adverts, small forms and comments are furniture, and what an
``<article>`` or ``<main>`` encloses is content.  For the rest, the word
streams of all pages of a host are treated as one text.  A run of words that
different pages share, most of them outside an article, is boilerplate.  Its
words are removed wherever they stand; the words around them stay.

Runs start at every word, which would make a table much larger than the pages.
So pages are first compared by marks: of the short word groups in a run, the one
with the smallest hash.  Equal runs have equal marks, and neighbouring runs
mostly share theirs.  Only runs whose marks recur are then compared themselves.
Both tables are partitioned by the words, so one large host is spread over the
cluster.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm.shingles import word_hashes
from carryover.llm.tables import read_table, stage_compressed
from carryover.llm.workers import ship_package

#: A tag also ends where the next one begins, so that no part of a page is read again and again.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*(?:>|(?=<))"""
                  r"""|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|(?=<))""", re.S)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HINT_WORDS = re.compile(r"[a-z]+")
_MAIN_ROLE = re.compile(r"""(?:^|\s)role\s*=\s*["']?\s*main\b""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)

#: Elements whose content is no text at all.
UNREAD = {"script", "style", "head", "template", "noscript", "iframe", "svg", "textarea", "object", "canvas"}
#: Elements that never belong to the main text.
FURNITURE = {"nav", "footer", "aside", "menu", "dialog", "button", "select"}
#: Names in class, id or role that say the same.
FURNITURE_HINTS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that a longer name may add to them, as in ``ad-box``; others, as in ``has-sidebar``, change its meaning.
CONTAINER_WORDS = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form", "global", "group",
    "holder", "icons", "inner", "item", "items", "link", "links", "list", "outer", "panel", "primary", "secondary",
    "section", "site", "slot", "top", "unit", "wrap", "wrapper"}
#: Elements that stand in a line of text; all others start and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a new one of their kind closes.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}

#: Where text belongs.  A form's text is one below its surroundings: a form may enclose the whole page.  An article
#: may begin in what only its name puts outside, but not in what is closed.
ARTICLE, ARTICLE_FORM, PAGE, PAGE_FORM, OUTSIDE, CLOSED = 5, 4, 3, 2, 1, 0


def _is_furniture(name: str) -> bool:
    """Whether a whole class, id or role names furniture."""
    words = set(_HINT_WORDS.findall(name))
    return bool(words & FURNITURE_HINTS) and words <= FURNITURE_HINTS | CONTAINER_WORDS


def _zone(tag: str, attributes: str, around: int, nested: bool) -> int:
    """Where the text of an element belongs, given its surroundings and whether
    an ``<article>`` encloses it.  An article in another is a comment or a
    teaser as often as not, so it is treated like any other element."""
    if around == CLOSED or tag in FURNITURE or attributes and _HIDDEN.search(attributes):
        return CLOSED
    if tag == "main" or tag == "article" and not nested or attributes and _MAIN_ROLE.search(attributes):
        return ARTICLE
    if around == OUTSIDE:
        return OUTSIDE
    if attributes and tag not in ("html", "body") and any(
            _is_furniture(name) for values in _HINT.findall(attributes) for name in "".join(values).lower().split()):
        return OUTSIDE
    if tag == "header" and around < ARTICLE_FORM:  # an article's own header holds its title
        return OUTSIDE
    return around - 1 if tag == "form" and around in (ARTICLE, PAGE) else around


def text_blocks(page: str) -> list[tuple[int, str]]:
    """The visible text blocks of a page in order, each with its zone.

    Character references are decoded and white space in a block becomes one
    space.  Unclosed and stray tags are tolerated.
    """
    blocks: list[tuple[int, str]] = []
    held: list[str] = []
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()  # how often each element is on the stack
    unclosed: set[str] = set()
    zone, at = PAGE, 0

    def end_block() -> None:
        text = " ".join("".join(held).split())
        if text:
            blocks.append((zone, text))
        held.clear()

    while True:
        match = _TAG.search(page, at)
        raw = page[at:match.start() if match else len(page)]
        if raw:
            held.append(entities.unescape(raw) if "&" in raw else raw)
        if match is None:
            break
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag in UNREAD:
            if not match[1] and not match[3].endswith("/"):
                close = None if tag in unclosed else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                if close is None and tag == "head" and tag not in unclosed:
                    close = re.compile(r"(?=<body[\s>])", re.I).search(page, at)
                if close is None:
                    unclosed.add(tag)
                at = close.end() if close else at if tag == "head" else len(page)
            continue
        if tag in INLINE and tag not in ("span", "a", "label"):
            if tag in ("br", "td", "th"):
                held.append(" ")
            continue
        inline = tag in INLINE
        if match[1]:
            if not inline:
                end_block()
            if opened[tag]:
                around, name = zone, ""
                while name != tag:
                    name, around = stack.pop()
                    opened[name] -= 1
                if around != zone:
                    end_block()
                zone = around
            continue
        if not inline:
            end_block()
        if tag in VOID:
            continue
        if stack and stack[-1][0] in SELF_CLOSING.get(tag, ()):
            name, zone = stack.pop()
            opened[name] -= 1
        inside = _zone(tag, match[3], zone, opened["article"] > 0)
        if inside != zone:
            end_block()
        stack.append((tag, zone))
        opened[tag] += 1
        zone = inside
    end_block()
    return blocks


def main_blocks(blocks: list[tuple[int, str]]) -> list[int]:
    """Blocks of the articles; of a page without any, all but its furniture.
    Forms are furniture unless they hold most of that text."""
    sizes = Counter()
    for zone, text in blocks:
        sizes[zone] += len(text)
    best = ARTICLE if sizes[ARTICLE] or sizes[ARTICLE_FORM] else PAGE
    zones = (best, best - 1) if sizes[best - 1] > sizes[best] else (best,)
    return [i for i, (zone, _) in enumerate(blocks) if zone in zones]


def _groups(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from every word on."""
    h = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[i:len(h) + i]
    return h


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from every place on."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


@dataclass(frozen=True)
class Runs:
    """The runs of a stretch of text, one from every word on."""
    first: int  # number of the first word in the page
    words: np.ndarray
    run: int
    main: np.ndarray  # whether the run touches the main text
    article: bool

    def marks(self) -> np.ndarray:
        size = self.run // 4 or 1
        return _least(_groups(self.words, size), self.run - size + 1)

    def hashes(self) -> np.ndarray:
        return _groups(self.words, self.run)


def page_runs(blocks: list[tuple[int, str]], run: int) -> Iterator[Runs]:
    """The runs of ``run`` words in a page.  None crosses an article's edge."""
    main, first = set(main_blocks(blocks)), 0
    for article, group in groupby(range(len(blocks)), key=lambda i: blocks[i][0] >= ARTICLE_FORM):
        numbers = list(group)
        words = word_hashes("\n".join(blocks[i][1] for i in numbers))
        if len(words) >= run:
            before = np.concatenate(([0], np.cumsum(np.repeat(
                [i in main for i in numbers], [blocks[i][1].count(" ") + 1 for i in numbers]))))
            yield Runs(first, words, run, before[run:] > before[:-run], article)
        first += len(words)


def _without(blocks: list[tuple[int, str]], starts: list[int], run: int) -> list[str]:
    """The main blocks without the words of the runs that begin at ``starts``.

    Runs that leave less than a tenth of the main text are the text itself, shown
    at several addresses, and stay.
    """
    main, first, out = set(main_blocks(blocks)), 0, []
    ends = [len(text.split(" ")) for _, text in blocks]
    change = np.zeros(sum(ends) + run + 1, dtype=np.int64)
    change[starts] += 1
    change[np.array(starts) + run] -= 1
    covered = np.cumsum(change) > 0
    in_main = np.repeat([i in main for i in range(len(blocks))], ends)
    if 10 * np.count_nonzero(in_main & ~covered[:len(in_main)]) < np.count_nonzero(in_main):
        return [blocks[i][1] for i in sorted(main)]
    for i, (_, text) in enumerate(blocks):
        if i in main:
            hidden = covered[first:first + ends[i]]
            if hidden.any():
                text = " ".join(w for w, gone in zip(text.split(" "), hidden.tolist()) if not gone)
            if text:
                out.append(text)
        first += ends[i]
    return out


def _table(columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns.values()], names=list(columns))


def _shared(table: DataFrame, least_pages: int, enough: Column) -> DataFrame:
    """The values of ``run`` on ``least_pages`` pages that touch a main text and
    for which ``enough`` holds, given ``pages`` and ``outside``, the number of
    pages that have the run outside an article."""
    # copies of a page share its key, so they count as one page
    return (table.groupBy("run", "page_key")
            .agg(F.max((~F.col("article")).cast("int")).alias("outside"), F.max("main").alias("main"))
            .groupBy("run").agg(F.count("*").alias("pages"), F.sum("outside").alias("outside"), F.max("main").alias("main"))
            .filter((F.col("pages") >= least_pages) & enough & F.col("main")).select("run"))


def _covered_words(pages: DataFrame, run: int, least_pages: int) -> DataFrame:
    """``page_key`` and ``covered``, the numbers of the words at which
    boilerplate runs begin, for the pages whose main text has any."""
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = {name: [] for name in ("page_key", "run", "article", "main")}
                for key, host, page in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                    for runs in page_runs(text_blocks(page), run):
                        found = runs.marks()
                        for main in (True, False):
                            values = np.unique(found[runs.main == main]).view(np.int64) ^ host
                            for name, value in zip(out, (key, values, runs.article, main)):
                                out[name].append(value if name == "run" else np.full(len(values), value))
                if out["run"]:
                    yield _table(out)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = {name: [] for name in ("page_key", "run", "article", "main", "start")}
                for key, host, page, known in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                    for runs in page_runs(text_blocks(page), run):
                        places = np.flatnonzero(np.isin(runs.marks().view(np.int64) ^ host, known))
                        n = len(places)
                        for name, value in zip(out, (
                                np.full(n, key), runs.hashes()[places].view(np.int64) ^ host,
                                np.full(n, runs.article), runs.main[places], places + runs.first)):
                            out[name].append(value)
                if out["run"]:
                    yield _table(out)

    kinds = "page_key long, run long, article boolean, main boolean"
    source = pages.select("page_key", "host", "html")
    marked = stage_compressed(source.mapInArrow(marks, kinds), "marks")
    # a boilerplate run is on more than half of its pages outside an article, and so is its mark on as many
    recurring = stage_compressed(_shared(marked, least_pages, 2 * F.col("outside") > least_pages), "recurring-marks")
    known = stage_compressed(marked.join(recurring, "run", "left_semi").groupBy("page_key")
                             .agg(F.collect_set("run").alias("known")), "marked-pages")
    table = stage_compressed(source.join(known, "page_key").select("page_key", "host", "html", "known")
                             .mapInArrow(compared, f"{kinds}, start long"), "runs")
    boilerplate = stage_compressed(
        _shared(table, least_pages, 2 * F.col("outside") > F.col("pages")), "boilerplate")
    return stage_compressed(table.filter("main").join(boilerplate, "run", "left_semi")
                            .groupBy("page_key").agg(F.collect_set("start").alias("covered")), "covered-words")


def extract(pages: DataFrame, *, run: int = 20, least_pages: int = 3, id_col: str = "page_id",
            url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Blocks are joined by line feeds.  Boilerplate is every run of ``run`` words
    that at least ``least_pages`` different pages of a host share, most of them
    outside an article; just its words are removed, and text that articles
    share stays, as does a main text that is almost all shared.  NULL pages have an
    empty text; pages without a url count as one host; repeated rows are kept.
    """
    ship_package(pages.sparkSession)
    page = F.coalesce(F.col(html_col), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    keyed = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), page.alias("html"),
                         F.xxhash64(page, host).alias("page_key"), F.xxhash64(host).alias("host"))
    covered = _covered_words(keyed, run, least_pages)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for source, starts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                blocks = text_blocks(source)
                out.append("\n".join(_without(blocks, starts, run) if starts
                                     else [blocks[i][1] for i in main_blocks(blocks)]))
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(3), pa.array(out, pa.string())],
                                             names=["page_id", "url", "text"])

    kind = keyed.schema["page_id"].dataType.simpleString()
    return (keyed.join(covered, "page_key", "left").select("html", "covered", "page_id", "url")
            .mapInArrow(texts, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract(read_table(spark, source_dir, "pages"))
