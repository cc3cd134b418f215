"""Main text of web pages, by deducing each site's template.

A page is a row of tokens: its containers and the text outside its article. Tokens with the same
occurrence vector over a host's pages form an equivalence class. The class of the page root,
once on every page, is the site's fixed frame, text included; a container of the frame, or of a
class nested in it, may hold the article. What remains in the article's slots is the page's text.

Occurrence vectors are never gathered: a token's is summed up by a fingerprint, its page count
and its largest count, all of which are added up before any shuffle.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text that stands on every page of a host is part of its frame from this many pages on.
FRAME_PAGES = 3
#: Elements without text of the page, whatever they hold. Forms have none either, unless the
#: page is in one.
SKIPPED = frozenset(
    "head nav menu footer aside script style noscript template iframe svg button select "
    "textarea dialog".split())
#: Classes, ids and roles, as whole names, that mark menus, headers, footers, sidebars, notices,
#: adverts and reader comments.
SKIPPED_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs masthead footer sidebar notice notices "
    "cookie cookies consent banner alert ad ads advert adverts advertisement advertising sponsor "
    "sponsored promo promotion comment comments respond".split())
COMMENT_NAMES = frozenset(("comment", "comments", "respond"))
ARTICLES = frozenset(("article", "main"))
#: Elements that stay within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open one of their own kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|textarea|noscript|template)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                    re.IGNORECASE)


@dataclass
class Page:
    """Text blocks, each with its container's path and whether it is in an article, and how
    often each container occurs."""

    blocks: list[tuple[str, bool, str]] = field(default_factory=list)
    containers: Counter = field(default_factory=Counter)


@dataclass
class Marked:
    """A form, or an element whose name marks it as no text of the page. It is a wrapper of the
    page itself when it holds most of its text and, unless it is a form, a heading or article."""

    form: bool
    comments: bool
    holds_article: bool = False
    size: int = 0

    def wraps_page(self, size: int) -> bool:
        return 2 * self.size > size and not self.comments and (self.form or self.holds_article)


def read_page(source: str) -> Page:
    """Containers and visible text blocks of a page; unclosed and stray tags are tolerated."""
    page, pieces, at = Page(), [], 0
    # An open element: tag, path, whether its text is skipped, whether it is in an article, and
    # the marked elements that it is in.
    open_elements: list[tuple[str, str, bool, bool, tuple[Marked, ...]]] = [("", "", False, False, ())]
    blocks = []

    def flush() -> None:
        _, path, skipped, article, marked = open_elements[-1]
        if pieces and not skipped:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((path, article, text, marked))
        pieces.clear()

    def close(tag: str) -> None:
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i][0] == tag:
                del open_elements[i:]
                return
            if tag in SIBLINGS and open_elements[i][0] in ("ul", "ol", "dl", "table", "article",
                                                           "main", "section", "div"):
                return

    for m in _TOKEN.finditer(source):
        pieces.append(source[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        flush()
        if m["end"]:
            close(tag)
            continue
        if tag in SIBLINGS:
            close(tag)
        elif open_elements[-1][0] == "p":
            close("p")
        given = " ".join("".join(n) for n in _NAMES.findall(m["rest"])).lower() if (
            "=" in m["rest"]) else ""
        names, whole = sorted(set(re.findall("[a-z0-9]+", given))), set(given.split())
        _, path, skipped, article, marked = open_elements[-1]
        path = f"{path}/{'.'.join([tag, *names])}"
        page.containers[path] += 1
        if tag not in VOID:
            skipped = skipped or tag in SKIPPED or tag == "header" and not article
            by_name = tag not in ("html", "body") and (
                not SKIPPED_NAMES.isdisjoint(whole) or "header" in whole and not article)
            if tag == "form" or by_name:
                marked = (*marked, Marked(not by_name, not COMMENT_NAMES.isdisjoint(whole)))
            if tag in ARTICLES or tag == "h1":
                for x in marked:
                    x.holds_article = True
            open_elements.append((tag, path, skipped, article or tag in ARTICLES, marked))
    pieces.append(source[at:])
    flush()
    size = 0  # without the readers' comments, which may be longer than the article
    for _, _, text, marked in blocks:
        if not any(x.comments for x in marked):
            size += len(text)
            for x in marked:
                x.size += len(text)
    page.blocks = [(path, article, text) for path, article, text, marked in blocks
                   if all(x.wraps_page(size) for x in marked)]
    return page


def main_text(source: str | None, article: str | None, frame: frozenset[str]) -> str:
    """Blocks of the article joined by newlines.

    ``article`` is the path of the site's article container. A page without it falls back on any
    article of its own, and then on all of its text but what is in ``frame``.
    """
    blocks = read_page(source or "").blocks
    own = [t for path, _, t in blocks if article and (path + "/").startswith(article + "/")]
    own = own or [t for _, inside, t in blocks if inside]
    return "\n".join(own or [t for _, _, t in blocks if t not in frame])


def site_templates(pages: DataFrame) -> DataFrame:
    """``(host, article, frame)``: each host's article container and fixed text."""
    def tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, source in zip(frame["host"], frame["html"], strict=True):
                page, mark = read_page(source or ""), xxhash.xxh64(source or "").intdigest()
                counts = Counter({("root", ""): 1})
                counts.update({("container", path): n for path, n in page.containers.items()
                               if path.rpartition("/")[2].partition(".")[0] in ARTICLES})
                counts.update(("text", text) for _, inside, text in page.blocks if not inside)
                rows += [(host, kind, token, n, xxhash.xxh32_intdigest(f"{mark}/{n}"))
                         for (kind, token), n in counts.items()]
            yield pd.DataFrame(rows, columns=["host", "kind", "token", "n", "mark"])

    found = (pages.select(_host().alias("host"), F.col("html").cast("string"))
             .mapInPandas(tokens, "host string, kind string, token string, n long, mark long")
             .groupBy("host", "kind", "token")
             .agg(F.count(F.lit(1)).alias("pages"), F.max("n").alias("most"),
                  F.sum("mark").alias("vector")))
    root = found.where("kind = 'root'").select(
        "host", F.col("pages").alias("all_pages"), F.col("vector").alias("root_vector"))
    in_frame = (F.col("vector") == F.col("root_vector")) & (F.col("pages") == F.col("all_pages"))
    article = (F.col("kind") == "container") & (F.col("most") == 1) & (
        in_frame | (2 * F.col("pages") >= F.col("all_pages")))
    fixed = (F.col("kind") == "text") & in_frame & (F.col("all_pages") >= FRAME_PAGES)
    return (found.where("kind != 'root'").join(root, "host").where(article | fixed)
            .groupBy("host")
            .agg(F.min(F.when(article, F.struct(-F.col("pages"), F.length("token"), "token")))
                 .alias("best"),
                 F.collect_list(F.when(fixed, F.col("token"))).alias("frame"))
            .select("host", F.col("best.token").alias("article"), "frame"))


def _host() -> Column:
    return F.coalesce(F.lower(F.try_parse_url(F.col("url").cast("string"), F.lit("HOST"))),
                      F.lit(""))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages`` (page_id, url, html).

    ``text`` holds the article's blocks in page order, one per line, with character references
    decoded and white space reduced to single spaces. It is empty for a null or empty page.
    Pages whose URL is missing or malformed count as one host.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(source, article, frozenset(fixed if fixed is not None else ()))
                     for source, article, fixed in zip(frame["html"], frame["article"],
                                                       frame["frame"], strict=True)]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts})

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.col("html").cast("string"), _host().alias("host"))
            .join(site_templates(pages), "host", "left")
            .select("page_id", "url", "html", "article", "frame")
            .mapInPandas(run, "page_id long, url string, text string"))
