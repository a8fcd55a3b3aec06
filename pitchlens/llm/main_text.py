"""Main text of web pages, found by what pages of the same host agree on.

Each page scores its containers by the text they hold outside links and votes
for the path of the one that holds the whole article: tags and classes from the
page's root, digits left out. The path with most votes on a host is then
extracted from all its pages; a page without it falls back to its own choice.
Menus, forms and the like are left out inside the chosen container, never
around it, so a page wrapped in a form or in a layout named after its sidebar
keeps its article.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.session import work_dir
from pitchlens.sources.tables import write_table

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
                    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe)\b.*?"
                    r"(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>"
                    r"|<[a-zA-Z/][^<>]*(?:>|\Z)",
                    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
CONTAINERS = {"html", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form",
              "table", "tbody", "tr", "td", "ul", "ol", "dl", "figure", "blockquote", "details", "dialog"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "dt", "dd", "th", "thead", "caption",
                       "figcaption", "address", "hr", "summary"}
HEADINGS = {"h1", "h2", "h3"}
# Containers that an article may lie in or be; quotations, lists and data tables are parts of one.
LAYOUT = {"html", "body", "main", "article", "section", "div", "form", "table", "tbody", "tr", "td"}
# Share of a container's text that one inside it must hold to stand for it; a table must hold all, or it is one of data.
WHOLE = 0.9
# Elements without text of the page's article, and words in class, id or role that say the same.
ASIDES = {"nav", "footer", "aside", "form", "dialog", "button"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "sponsor", "sponsored", "promo", "banner", "cookie",
               "cookies", "consent", "notice", "notices", "alert", "popup", "modal", "newsletter", "subscribe", "signup",
               "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "masthead",
               "comment", "comments", "respond", "replies", "disqus", "share", "sharing", "social", "related",
               "recommended", "widget", "search", "login", "contentinfo", "complementary", "pagination", "toc"}


class Container(NamedTuple):
    """An element with blocks inside: the number of the one around it, its name in paths and whether it looks like a menu or the like."""

    around: int
    tag: str
    path: str
    marked: bool


class Block(NamedTuple):
    """A run of text between block tags, with the number of its innermost container."""

    inside: int
    tag: str
    text: str
    linked: int


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """A container's name in paths and whether its names mark it as no part of an article."""
    classes, words = [], set()
    for kind, *values in NAMES.findall(attributes):
        value = "".join(values).lower()
        words |= set(re.findall(r"[a-z]+", value))
        if kind.lower() == "class":
            classes = sorted({re.sub(r"\d+", "", c) for c in value.split()})
    return ".".join([tag, *filter(None, classes)]), bool(words & ASIDE_WORDS)


def read_page(html: str) -> tuple[list[Container], list[Block]]:
    """A page's containers, outer ones first, and its text blocks in order."""
    containers, blocks = [Container(0, "", "", False)], []
    open_ = [0]
    texts: list[str] = []
    linked = at = links = 0
    block_tag = ""

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split())
        if text:
            blocks.append(Block(open_[-1], block_tag, text, linked))
        texts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        texts.append(text)
        linked += len(text) if links else 0

    for mark in MARKUP.finditer(html):
        add(html[at:mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            links = 0 if mark["end"] else 1
        elif tag == "br":
            texts.append(" ")
        elif tag in BLOCKS or tag in ASIDES:
            flush()
            links, block_tag = 0, "" if mark["end"] else tag
            if tag in CONTAINERS or tag in ASIDES:
                if not mark["end"]:
                    label, named = _label(tag, mark["attributes"])
                    top = tag == "header" and not any(containers[i].tag in ("article", "main") for i in open_)
                    marked = tag in ASIDES or top or named and tag not in ("html", "body", "main")
                    containers.append(Container(open_[-1], tag, f"{containers[open_[-1]].path} {label}".lstrip(), marked))
                    open_.append(len(containers) - 1)
                elif any(containers[i].tag == tag for i in open_):
                    while containers[open_.pop()].tag != tag:
                        pass
    add(html[at:])
    flush()
    return containers, blocks


def _sums(containers: list[Container], blocks: list[Block], worth: Callable[[Block], int], asides: set[int]) -> list[int]:
    """Worth of the blocks in each container, without those in ``asides`` inside it."""
    sums = [0] * len(containers)
    for b in blocks:
        sums[b.inside] += worth(b)
    for i in range(len(containers) - 1, 0, -1):
        if i not in asides:
            sums[containers[i].around] += sums[i]
    return sums


def _worth(block: Block) -> int:
    return max(0, len(block.text) - 2 * block.linked)


def find_asides(containers: list[Container], blocks: list[Block]) -> set[int]:
    """Containers that hold no part of the article.

    One that looks like that but holds most of the page's text and its title or
    article is a wrapper, and so is a form without which the page has no text.
    """
    text = _sums(containers, blocks, _worth, set())
    titles = _sums(containers, blocks, lambda b: b.tag == "h1", set())
    for i in range(len(containers) - 1, 0, -1):
        c = containers[i]
        titles[c.around] += not c.marked and c.tag in ("article", "main")
    # An article in an article counts for all that is around both.
    for i in range(len(containers) - 1, 0, -1):
        titles[containers[i].around] += titles[i] > 0
    asides = {i for i, c in enumerate(containers) if c.marked and not (2 * text[i] >= text[0] and titles[i])}
    if text[0] and not _sums(containers, blocks, _worth, asides)[0]:
        asides -= {i for i in asides if containers[i].tag == "form" and 2 * text[i] >= text[0]}
    return asides


def best_path(containers: list[Container], blocks: list[Block], asides: set[int]) -> str:
    """Path of the container that holds the whole article: an article or main element if there is one.

    Otherwise the innermost one outside which the page has no heading and hardly any text.
    """
    text = _sums(containers, blocks, _worth, asides)
    if not text[0]:
        return ""
    outside = set(asides)
    for i, c in enumerate(containers):
        if i and c.around in outside:
            outside.add(i)
    for tag in ("article", "main"):
        found = [i for i, c in enumerate(containers) if c.tag == tag and i not in outside and text[i]]
        total = sum(text[i] for i in found)
        # An outer article comes before those in it and holds all their text.
        for i in found:
            if 2 * text[i] > total or 2 * text[i] > text[0]:
                return containers[i].path
    headings = _sums(containers, blocks, lambda b: b.tag in HEADINGS, asides)
    best = 0
    for i, c in enumerate(containers):
        if (i and c.around == best and i not in asides and c.tag in LAYOUT
                and text[i] >= (1 if c.tag == "table" else WHOLE) * text[best] and headings[i] == headings[best]):
            best = i
    return containers[best].path


def text_at(path: str, containers: list[Container], blocks: list[Block], asides: set[int]) -> str:
    """The blocks in containers at ``path``, without those in asides further inside."""
    inside: list[bool | None] = []
    for i, c in enumerate(containers):
        held = inside[c.around] if i else None
        inside.append((c.path == path or None) if held is None else held and i not in asides)
    return "\n\n".join(b.text for b in blocks if inside[b.inside])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Id, url and ``text`` of each row: the blocks of its main container, two line breaks between them.

    White space in a block becomes one space and character references are decoded.
    Null, empty and textless pages give an empty text. Rows without a host in
    their url share one. The votes are counted by host and path, so a host with a
    third of all pages is no burden, and the winners are stored: Spark then
    broadcasts them if the table is small and joins by host if not.
    """
    spark = pages.sparkSession
    host = F.regexp_extract(F.lower(F.coalesce(F.col(url), F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), host.alias("host"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))

    @F.pandas_udf("string")
    def vote(pages_: pd.Series) -> pd.Series:
        def choice(page: str) -> str:
            read = read_page(page)
            return best_path(*read, find_asides(*read))
        return pages_.map(choice)

    votes = rows.select("host", vote("html").alias("path")).groupBy("host", "path").count().filter("path <> ''")
    winners = write_table(votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")),
                          work_dir(spark, "host-paths"))

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for pages_, paths in batches:
            out = []
            for page, path in zip(pages_, paths, strict=True):
                read = read_page(page)
                asides = find_asides(*read)
                out.append(path and text_at(path, *read, asides) or text_at(best_path(*read, asides), *read, asides))
            yield pd.Series(out, dtype=object)

    return rows.join(winners, "host", "left").select(F.col("id").alias(id_col), F.col("url").alias(url),
                                                     extract("html", "path").alias("text"))
