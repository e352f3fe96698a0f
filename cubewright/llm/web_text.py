"""Main text of web pages, from container paths that pages of a host agree on.

Each page's containers are scored by the running text that they hold.  Text
within the best one counts as the article's, other text as the page's frame.
With that, the page votes on the path of each container that holds text: tags
and classes from the root down, with digits generalised.  Votes are added up per
host in Spark.  Each page is then read again; where pages of the host disagree on
a path, the majority by length of text decides, elsewhere the page itself.  So a
rare template keeps its text, and remarks below a short article stay out.

Menus, adverts, forms, comments and the like are left out by tag and by class or
id wherever they stand.  Inside an article a class must name nothing else to rule
out a block, and inline elements are left out only as adverts or if hidden, so
highlighted code stays whole.  Null and empty pages, and pages without running
text, give empty text.  Pages without a host vote together.  Repeated pages and
extra columns stay as they are; an own column ``text`` is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cubewright.llm.common import written
from cubewright.session import pickle_by_value, table_path

pickle_by_value(__name__)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([A-Za-z][A-Za-z0-9:-]*+)([^>]*+)>|<[!?/][^>]*+>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([A-Za-z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[^\s_-]+")

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp template".split())
#: Elements that do not end a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
OUTSIDE = frozenset("head nav footer aside form button select option dialog menu svg object canvas audio video".split())
#: Parts of class names and ids that tell the same.
OUTSIDE_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement sponsor sponsored promo promotion sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer masthead comment comments discussion disqus replies respond cookie cookies consent gdpr "
    "notice banner popup modal overlay share sharing social related recommended newsletter subscribe signup login search "
    "widget toolbar pager pagination".split())
ADVERTS = frozenset("ad ads adbox advert adverts advertisement sponsor sponsored promo promotion".split())
#: Parts of names that say where something stands or how it is built, but not what it holds.
STRUCTURE = frozenset(
    "area article articles bar block body bottom box button buttons card cards column container content count desktop feed "
    "fixed form global grid group header icon icons inner item items js left like link links list main mobile module more new "
    "outer page panel post posts primary reader right row secondary section site slot sticky text thread title tools top unit "
    "user wrap wrapper you zone".split())
#: Elements that hold a piece of text rather than a part of the page.
TEXT = frozenset("p pre blockquote li dt dd td th figure figcaption h1 h2 h3 h4 h5 h6".split())
#: Elements that a class name does not rule out, as it speaks of the whole page there.
WHOLE = frozenset(("html", "body", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Share of a page's running text in the container from which the search goes outwards, at least.
MOST = 0.8


class Block(NamedTuple):
    """A line of text, the containers around it from the root down, its element, and its characters in links."""

    text: str
    around: tuple[int, ...]
    tag: str
    linked: int


def _attributes(source: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(source)}


def _hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get("style", "").replace(" ", "")


def _outside(tag: str, attributes: dict[str, str], article: bool) -> bool:
    """Whether a block is part of the page's frame."""
    if tag in OUTSIDE or tag == "header" and not article or _hidden(attributes):
        return True
    if tag in WHOLE:
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}".lower()
    if article or tag in TEXT:
        parts = [set(_NAME_PART.findall(re.sub(r"\d+", "", name))) for name in names.split()]
        return any(p & OUTSIDE_NAMES and p <= OUTSIDE_NAMES | STRUCTURE for p in parts)
    parts = set(_NAME_PART.findall(names))
    return bool(parts & OUTSIDE_NAMES) or "header" in parts


def _inline_outside(attributes: dict[str, str]) -> bool:
    return _hidden(attributes) or bool(ADVERTS & set(_NAME_PART.findall(attributes.get("class", "").lower())))


def read_page(html: str) -> tuple[list[Block], list[str]]:
    """The lines of text outside menus and the like, and the path of each container."""
    blocks: list[Block] = []
    paths: list[str] = []
    stack: list[tuple[str, int, bool]] = []  # tag, container number or -1, left out
    words: list[str] = []
    linked, in_link, at = 0, False, 0
    muted, depth = "", 0  # an inline element that is left out, and how many of its kind are open in it

    def close() -> None:
        nonlocal linked
        line = " ".join(unescape("".join(words)).split())
        if line and not (stack and stack[-1][2]):
            around = tuple(number for _, number, _ in stack if number >= 0)
            blocks.append(Block(line, around, stack[-1][0] if stack else "", linked))
        words.clear()
        linked = 0

    def text(until: int) -> None:
        nonlocal linked
        if until > at and not muted:
            words.append(html[at:until])
            linked += (until - at) * in_link

    while found := _MARKUP.search(html, at):
        text(found.start())
        at = found.end()
        ending, tag, rest = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not ending:
                end = re.compile(rf"</{tag}[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in INLINE:
            in_link = not ending if tag == "a" else in_link
            if tag == "br":
                words.append(" ")
            if muted:
                depth += (tag == muted) * (-1 if ending else 1)
                muted = muted if depth else ""
            elif tag not in VOID and not ending and "=" in rest and _inline_outside(_attributes(rest)):
                muted, depth = tag, 1
            continue
        close()
        in_link, muted = False, ""
        if ending:
            if any(tag == open_ for open_, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if stack and stack[-1][0] in ("p", *HEADINGS) or stack and tag == stack[-1][0] in ("li", "dt", "dd", "td", "tr"):
            stack.pop()  # its end tag was left out
        if tag in VOID:
            continue
        attributes = _attributes(rest) if rest.strip(" /") else {}
        article = any(open_ in ("article", "main") for open_, _, _ in stack)
        out = bool(stack and stack[-1][2]) or _outside(tag, attributes, article)
        number = -1
        if tag not in ("p", *HEADINGS):
            kind = re.sub(r"\d+", "#", ".".join([tag, *sorted(attributes.get("class", "").split())]))
            above = next((paths[n] for _, n, _ in reversed(stack) if n >= 0), "")
            number = len(paths)
            paths.append(f"{above}/{kind}")
        stack.append((tag, number, out))
    text(len(html))
    close()
    return blocks, paths


def _running(block: Block) -> int:
    return max(0, len(block.text) - 2 * block.linked)


def best_container(blocks: list[Block], paths: list[str]) -> tuple[str, float]:
    """Path and score of the container that holds the running text of a page.

    From the innermost one with most of it, outer ones are taken in unless what they add is mostly links.
    """
    held: dict[int, float] = {}
    length: dict[int, int] = {}
    linked: dict[int, int] = {}
    for block in blocks:
        running = 0 if block.tag in HEADINGS else _running(block)
        for number in block.around:
            held[number] = held.get(number, 0) + running
            length[number] = length.get(number, 0) + len(block.text)
            linked[number] = linked.get(number, 0) + block.linked
    if not held or not max(held.values()):
        return "", 0.0
    most = max(held.values())
    best = max(number for number, score in held.items() if score >= MOST * most)
    parent = {b: a for block in blocks for a, b in zip(block.around, block.around[1:])}
    above = [best]
    while above[-1] in parent:
        above.append(parent[above[-1]])
    tag = lambda number: paths[number].rpartition("/")[2].partition(".")[0]
    article = next((n for n in above if tag(n) == "article"), None) or next((n for n in above if tag(n) == "main"), None)
    if article is not None:
        return paths[article], held[article]
    for outer in above[1:]:  # take in all running text around, and a title
        if tag(outer) in WHOLE:  # remarks stand there too, behind the text and in containers of their own
            start = next(i for i, b in enumerate(blocks) if best in b.around)
            added = [(i, b) for i, b in enumerate(blocks) if outer in b.around and best not in b.around]
            own = sum(_running(b) for i, b in added if i < start or b.around[-1] == outer)
            if added and 2 * own <= sum(len(b.text) for _, b in added):
                break
        if 2 * (linked[outer] - linked[best]) <= length[outer] - length[best]:
            best = outer
    return paths[best], held[best]


def _own_choice(blocks: list[Block], paths: list[str]) -> tuple[list[str], list[bool]]:
    """The path of each block's innermost container, and whether the page takes the block for its article's."""
    best, _ = best_container(blocks, paths)
    places = [paths[b.around[-1]] if b.around else "" for b in blocks]
    return places, [any(paths[n] == best for n in b.around) if best else not b.around for b in blocks]


def votes(html: str) -> list[tuple[str, int, int]]:
    """``(path, inside, outside)``: running text that a page counts to its article and to its frame at each path."""
    blocks, paths = read_page(html)
    held: dict[str, list[int]] = {}
    for block, place, inside in zip(blocks, *_own_choice(blocks, paths)):
        if block.tag not in HEADINGS:
            held.setdefault(place, [0, 0])[not inside] += _running(block)
    return [(path, inside, outside) for path, (inside, outside) in held.items()]


def extract(html: str, kept: Collection[str] | None, dropped: Collection[str] | None = None) -> str:
    """The article's text.  The host has decided on the paths ``kept`` and ``dropped``, the page decides on others."""
    blocks, paths = read_page(html)
    kept, dropped = frozenset(() if kept is None else kept), frozenset(() if dropped is None else dropped)
    return "\n".join(block.text for block, place, inside in zip(blocks, *_own_choice(blocks, paths))
                     if place in kept or inside and place not in dropped)


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to pages with ``url`` and ``html``."""

    @pandas_udf("array<struct<path: string, inside: long, outside: long>>")
    def vote(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in html:
            yield pd.Series([[dict(zip(("path", "inside", "outside"), v)) for v in votes(h or "")] for h in batch], dtype=object)

    @pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([extract(h or "", k, d) for h, k, d in zip(*columns)], dtype=object)

    hosted = pages.select(F.struct("*").alias("page"), F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"))
    counted = hosted.select("host", F.explode(vote("page.html")).alias("v")).groupBy("host", "v.path").agg(
        F.sum("v.inside").alias("inside"), F.sum("v.outside").alias("outside"))
    disputed = counted.filter("inside > 0 AND outside > 0").groupBy("host").agg(
        F.collect_list(F.when(F.col("inside") >= F.col("outside"), F.col("path"))).alias("kept"),
        F.collect_list(F.when(F.col("inside") < F.col("outside"), F.col("path"))).alias("dropped"))
    joined = hosted.join(written(disputed, "container-paths"), "host", "left").withColumn("text", text("page.html", "kept", "dropped"))
    return joined.select(*(F.col("page")[c].alias(c) for c in pages.columns if c != "text"), "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
