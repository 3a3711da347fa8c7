"""Main text of web pages: all of it but the furniture, which the pages of a host help to find.

On each page the blocks of text outside menus, adverts, comments and the like are grouped by the path of
the containers around them.  A container outside the article whose text is the same on all pages of a
host belongs to the site.  Every page is read again without its host's repeated containers, and gives
the text of the narrowest container that holds all its remaining blocks, lists of links aside.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.corpus import map_texts, read_table, saved
from medledger.operators.joins import bounded_broadcast

# Quotes count only behind an equals sign.  No part is tried twice, so the time stays linear on broken pages too.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>"""
                    r"""|<[!?][^>]*+(?:>|\Z)|</?[a-zA-Z][^<>]*+\Z""", re.S)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose content is no markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "noframes", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"body", "div", "article", "main", "section", "table", "tbody", "tr", "td", "center"}
# A start tag on the left ends an open element on the right, as pages may leave out these end tags.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body"}
ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "svg", "template", "dialog",
              "menu", "object"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|footer\w*"
    r"|masthead|site-header|page-header|cookies?|consent|gdpr|popup|modal|overlay|comments?|commentlist|disqus|respond"
    r"|share(?=$|\s|[_-](?:bar|box|buttons?|icons?|links?|this|tools?))|share(?:bar|buttons?|this)|sharing|social|newsletter|subscribe|signup|login|widget|pagination|pager|toolbar|skip-link)(?:$|[\s_-])", re.I)
# Articles have parts of these names too, so they count only where most of the text is links.
DOUBTFUL_NAMES = re.compile(r"(?:^|[\s_-])(?:side|header|notices?|alert|repl(?:y|ies)|discussion|related|recommend\w*|search)"
                            r"(?:$|[\s_-])", re.I)
# As classes of containers these name messages of the site and what readers wrote.
MESSAGE_NAMES = re.compile(r"(?:^|[\s_-])(?:notices?|alert|repl(?:y|ies)|discussion)(?:$|[\s_-])", re.I)
# The header of such a container is the article's own.
STORY_NAMES = re.compile(r"[./-](?:article|entry|post|story)(?:$|[./-])", re.I)
LISTS = {"ul", "ol", "dl"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
REPEATED_ON = 10  # different pages must agree on a container's text before it counts as the site's
MAX_BROADCAST_HOSTS = 200_000


class Block(NamedTuple):
    path: str
    text: str
    in_article: bool
    link_chars: int  # 0 in headings, which often link to their own page

    @property
    def linked(self) -> bool:
        return 2 * self.link_chars > len(self.text)


class Element(NamedTuple):
    tag: str
    path: str
    in_article: bool
    aside: bool
    doubted_from: int | None = None  # first block of an element that is furniture if it is mostly links


def furniture_by_name(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element's class, role and id make it furniture, and whether they do if it is mostly links.

    Headings and whole pages never are.  In an article, ids name sections and paragraphs have classes of
    their own, so only classes and roles of containers and lists tell enough.
    """
    if tag in HEADINGS or tag in ("html", "body", "article", "main"):
        return False, False
    names = [(kind.lower(), value.strip("\"'")) for kind, value in NAMES.findall(attributes)]
    every = " ".join(value for _, value in names)
    telling = every
    if in_article:
        telling = " ".join(value for kind, value in names if kind != "id") if tag in CONTAINERS | LISTS else ""
    messages = " ".join(value for kind, value in names if kind == "class") if tag in CONTAINERS | LISTS else ""
    return bool(ASIDE_NAMES.search(telling) or MESSAGE_NAMES.search(messages)), bool(ASIDE_NAMES.search(every) or DOUBTFUL_NAMES.search(every))


def page_blocks(html: str) -> list[Block]:
    """Each block of text outside the page's furniture, in page order.

    A path names tags and classes with digits left out, so that numbered classes agree.
    """
    blocks: list[Block] = []
    page = Element("", "", False, False)
    stack: list[Element] = []
    text: list[str] = []
    inner, in_link, link_chars, at = page, False, 0, 0

    def end_block() -> None:
        nonlocal link_chars
        if words := "".join(text).split():
            joined = " ".join(words)
            blocks.append(Block(inner.path, joined, inner.in_article, 0 if inner.tag in HEADINGS else link_chars))
        text.clear()
        link_chars = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            start = stack.pop().doubted_from
            if start is not None and 2 * sum(b.link_chars for b in blocks[start:]) > sum(len(b.text) for b in blocks[start:]):
                del blocks[start:]

    while at < len(html):
        tag = MARKUP.search(html, at)
        if not inner.aside:
            text.append(unescape(html[at:tag.start() if tag else len(html)]))
            if in_link:
                link_chars += len(text[-1].strip())
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                text.append(" ")
            elif name == "a":
                in_link = not closing and "href" in attributes.lower()
            continue
        end_block()
        if closing:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].tag == name), None)
            if depth is not None:
                close(depth)
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in EMPTY:
            ended = ENDS.get(name, set()) | {"p"}
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].tag in ended:
                    close(k)
                    break
                if stack[k].tag in SCOPES:
                    break
            _, above, in_article, aside, _ = stack[-1] if stack else page
            by_name, if_links = furniture_by_name(name, attributes, in_article) if attributes else (False, False)
            aside = aside or by_name or (name in ASIDE_TAGS and not (name == "header" and (in_article or STORY_NAMES.search(above))))
            if name in CONTAINERS:
                names = " ".join(value.strip("\"'") for _, value in NAMES.findall(attributes))
                above += "/" + ".".join([name, *sorted(re.sub(r"\d+", "", names).split())])
            stack.append(Element(name, above, in_article or name in ("article", "main"), aside,
                                 len(blocks) if if_links and not aside else None))
        inner = stack[-1] if stack else page
    end_block()
    close(0)
    return blocks


def inside(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def outer_texts(blocks: list[Block]) -> dict[str, str]:
    """Text by container path, outside article and main elements."""
    texts: dict[str, list[str]] = {}
    for block in blocks:
        if not block.in_article:
            texts.setdefault(block.path, []).append(block.text)
    return {path: "\n".join(own) for path, own in texts.items()}


def main_text(html: str, repeated: Collection[str] | None) -> str:
    """All blocks but those in the site's ``repeated`` containers and lists of links beside the article."""
    blocks = [b for b in page_blocks(html) if b.in_article or b.path not in (repeated or ())]
    around = "/".join(commonprefix([b.path.split("/") for b in blocks if not b.linked]))
    return "\n".join(b.text for b in blocks if inside(b.path, around))


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Null and empty pages, and pages without an article, give the empty text.  Pages without a readable
    host are compared with each other.  Repeated rows are read alike; further columns of ``pages`` are ignored.
    """
    def outside():
        def apply(hosts, htmls):
            rows = []
            for name, html in zip(hosts, htmls):
                blocks = page_blocks(html)
                whole = "\n".join(b.text for b in blocks)
                page = zlib.crc32(whole.encode())
                # What makes up most of a page is no furniture: it counts as different on every page.
                rows += [(name, path, zlib.crc32(text.encode()) if 2 * len(text) < len(whole) else page, page)
                         for path, text in outer_texts(blocks).items()]
            return {column: [row[k] for row in rows] for k, column in enumerate(("host", "path", "content", "page"))}
        return apply

    known = pages.select("page_id", "url", host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    containers = map_texts(known, "host string, path string, content long, page long", outside, "host", "html")
    same = (containers.groupBy("host", "path")
            .agg(F.min("content").alias("low"), F.max("content").alias("high"), F.approx_count_distinct("page").alias("n"))
            .where((F.col("low") == F.col("high")) & (F.col("n") >= REPEATED_ON)))
    repeated = saved(same.groupBy("host").agg(F.collect_list("path").alias("repeated")))
    chosen = known.join(bounded_broadcast(repeated, MAX_BROADCAST_HOSTS), "host", "left")

    def extract():
        def apply(rows, htmls):
            return {"page": [{"page_id": r["page_id"], "url": r["url"]} for r in rows],
                    "text": [main_text(html, r["repeated"]) for r, html in zip(rows, htmls)]}
        return apply

    id_type = pages.schema["page_id"].dataType.simpleString()
    rows = chosen.select(F.struct("page_id", "url", "repeated").alias("page"), "html")
    texts = map_texts(rows, f"page struct<page_id: {id_type}, url: string>, text string", extract, "page", "html")
    return texts.select("page.*", "text", F.length("text").cast("long").alias("n_chars"))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return page_texts(read_table(spark, folder, "pages"))
