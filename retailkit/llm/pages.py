"""Main text of web pages, found by comparing each page with its neighbours on the same host.

Pages of a host are put in the order of their URL paths, and each is aligned with the next one by
the longest common subsequence of their text lines. Lines that two neighbours share belong to the
site and are deleted. Markup then corrects the comparison: text inside an article element stays even
if a neighbour has it too, and menus, footers, adverts and the like go even if they differ. An element
is judged by its own name and marks. Forms and parts of the site that turn out to hold the article are
frames around it, and do not count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.hashing import SLICE_BYTES
from retailkit.llm.staging import staged

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.DOTALL)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements whose content is no text of the page; it is skipped up to the end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "annotation", "annotation-xml", "select", "object"}

#: Elements without an end tag.
VOID = {"area", "base", "col", "embed", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Elements that hold no main text, whatever is in them.
ASIDE = {"nav", "header", "footer", "aside", "dialog", "menu", "head", "button"}

#: Words of class, id and role attributes that mark the same.
ASIDE_WORDS = {
    *("ad", "ads", "adsbygoogle", "advert", "adverts", "advertisement", "advertising", "sponsored", "promo", "cookie", "cookies", "consent"),
    *("newsletter", "subscribe", "breadcrumb", "breadcrumbs", "comment", "comments", "commentlist", "respond", "related", "share", "sharing", "social"),
}

#: Words that mark parts of the site around the main text, or a frame around all of it.
SITE_WORDS = {
    *("banner", "notice", "popup", "modal", "sidebar", "menu", "navbar", "navigation", "nav", "header", "footer", "complementary"),
    *("contentinfo", "search"),
}

#: Words that may stand beside those in one name, as in site-header or ad-slot. With any other word
#: a name says something else: with-sidebar, related-work.
JOINED_WORDS = {
    *("site", "page", "main", "top", "bottom", "left", "right", "global", "primary", "secondary", "list", "box", "slot", "bar", "block"),
    *("container", "wrapper", "wrap", "widget", "area", "section", "form", "button", "buttons", "link", "links", "post", "posts", "article"),
    *("articles", "stories", "item", "items", "icons", "unit", "inner", "outer", "signup", "thread", "x", "google"),
}

#: Elements that hold the main text.
MAIN = {"article", "main"}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements that begin and end a block of text.
BLOCKS = HEADINGS | {
    *("address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure"),
    *("footer", "form", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre"),
    *("section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "caption", "head"),
}

#: Block elements that an author may leave open; they do not hold other blocks.
LEAVES = HEADINGS | {"p", "li", "dt", "dd", "tr", "td", "th", "hr"}

#: What an element is: text of the page, a part of the site unless the article is in it, or aside with all it holds.
TEXT, DOUBTFUL, OUT = 0, 1, 2


class Line(NamedTuple):
    """One block of text: inside an article or main element, set aside by markup, and inside an article."""

    text: str
    main: bool
    aside: bool
    article: bool


class Place(NamedTuple):
    """Where the reader of a page stands; doubtful has the number and name of each doubtful element around."""

    main: bool = False
    article: bool = False
    aside: bool = False
    doubtful: tuple[tuple[int, str], ...] = ()


def role(name: str, attributes: str, article: bool) -> int:
    """What an element is by its own name, class, id and role; article tells whether it is inside one.

    An article's own header is its heading, and ids in an article are often headings in short form.
    """
    if name in ASIDE and not (article and name == "header"):
        return OUT
    found = DOUBTFUL if name in ("form", "fieldset") else TEXT
    if name in ("html", "body"):
        return found
    for m in NAMED.finditer(attributes):
        for mark in (m[2] or m[3] or m[4] or "").split():
            words = {w.lower() for w in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", mark)}
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | SITE_WORDS | JOINED_WORDS:
                return OUT
            of_site = words & SITE_WORDS and words <= SITE_WORDS | JOINED_WORDS and name not in MAIN | HEADINGS
            if of_site and not (article and (m[1].lower() == "id" or "header" in words)):
                found = DOUBTFUL
    return found


def _end_of(page: str, name: str, at: int) -> int | None:
    """Where the element ends whose start tag ends at the given place, if it is ever closed."""
    depth = 1
    for tag in re.compile(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>", re.IGNORECASE).finditer(page, at):
        depth += -1 if tag[1] else 1
        if not depth:
            return tag.end()
    return None


def lines(page: str) -> list[Line]:
    """The text blocks of a page in order, white space reduced to single spaces and references decoded."""
    out: list[tuple[str, Place]] = []
    held: list[str] = []
    stack: list[tuple[str, Place]] = []
    place, leaf_aside = Place(), False
    frames: set[tuple[int, str]] = set()  # doubtful elements that hold the page or its article
    unclosed: set[str] = set()
    at = 0

    def close() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((text, place._replace(aside=place.aside or leaf_aside)))

    while tag := TAG.search(page, at):
        held.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            held.append(" ")
        elif name == "br":
            held.append(" ")
        elif name in BLOCKS:
            close()
            if tag[1]:
                leaf_aside = False
                if any(x[0] == name for x in stack):
                    while (top := stack.pop())[0] != name:
                        pass
                    place = top[1]
                continue
            if name in MAIN:
                frames.update(place.doubtful)
            elif name in ("h1", "nav", "footer"):  # a form with these is around the whole page
                frames.update(x for x in place.doubtful if x[1] == "form")
            kind = role(name, tag[3], place.article)
            if name in LEAVES:
                leaf_aside = kind != TEXT
            elif not tag[3].endswith("/"):
                leaf_aside = False
                stack.append((name, place))
                doubtful = (*place.doubtful, (at, name)) if kind == DOUBTFUL else place.doubtful
                place = Place(place.main or name in MAIN, place.article or name == "article", place.aside or kind == OUT, doubtful)
        elif name and not tag[1] and name not in VOID | unclosed and role(name, tag[3], place.article) == OUT:
            end = _end_of(page, name, at)  # inside a line: only this element goes
            if end is None:
                unclosed.add(name)
            else:
                at = end
                held.append(" ")
    held.append(page[at:])
    close()
    return [Line(text, p.main, p.aside or not frames.issuperset(p.doubtful), p.article) for text, p in out]


def shared_lines(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Positions in a and in b of a longest common subsequence."""
    places = defaultdict(list)
    for j, x in enumerate(b):
        places[x].append(j)
    ends: list[int] = []  # smallest end in b of a common subsequence of each length
    links: list[tuple] = []
    for i, x in enumerate(a):
        for j in reversed(places.get(x, ())):
            k = bisect_left(ends, j)
            link = (i, j, links[k - 1] if k else None)
            ends[k : k + 1], links[k : k + 1] = [j], [link]
    left, right = [], []
    link = links[-1] if links else None
    while link:
        left.append(link[0])
        right.append(link[1])
        link = link[2]
    return left[::-1], right[::-1]


def _hash(line: str) -> int:
    return int.from_bytes(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _by_page(read: Callable[..., list], column: str, schema: list[pa.Field]):
    """For mapInArrow: the html column and the given one are replaced by what read() returns for each page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, batch.num_rows * SLICE_BYTES // max(SLICE_BYTES, batch.nbytes))
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                rest = part.drop_columns(list({"html", column}))
                found = [read(*row) for row in zip(part.column("html").to_pylist(), part.column(column).to_pylist(), strict=True)]
                columns = [pa.array([x[k] for x in found], f.type) for k, f in enumerate(schema)]
                yield pa.RecordBatch.from_arrays([*rest.columns, *columns], [*rest.schema.names, *(f.name for f in schema)])

    return run


def _surroundings(page: str | None, _: object) -> list:
    return [[_hash(x.text) for x in lines(page or "") if not x.article]]


def _main_text(page: str | None, shared: list[int] | None) -> list:
    site = set(shared or ())
    found = [(x, x.article or _hash(x.text) not in site) for x in lines(page or "") if not x.aside]
    # A neighbour that has nearly all of the main text is a copy of the page; that text is not the site's.
    main = sum(len(x.text) for x, _ in found if x.main)
    copied = sum(len(x.text) for x, own in found if x.main and own) * 10 < main
    kept = [x.text for x, own in found if own or copied and x.main]
    return ["\n".join(kept), len(site)]


def _compare_neighbours(across: bool):
    """For mapInArrow over pages in URL order: the lines that each page shares with the next or previous one.

    The first and last page of a partition are also returned with all their lines and its number in
    slot. They are compared in a second step (across), in which only pages of different slots meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = previous = None
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in PAGE), strict=True):
                first = first or row
                if previous and previous[0] == row[0] and (previous[4] != row[4]) == across:
                    for own, at in zip((previous, row), shared_lines(previous[3], row[3]), strict=True):
                        if at:
                            out.append((*own[:3], [own[3][k] for k in at], None))
                previous = row
            yield _rows(out)
        if first and not across:
            yield _rows([first, previous])

    return run


#: Columns of a page in the comparison.
PAGE = {"host": pa.string(), "path": pa.string(), "page": pa.string(), "hashes": pa.list_(pa.int64()), "slot": pa.int32()}
PAGE_SCHEMA = "host string, path string, page string, hashes array<bigint>, slot int"


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(PAGE.values())], list(PAGE))


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text (blocks in page order, one per line) and n_shared (different lines also on a neighbour).

    pages: page_id, url and html; other columns are ignored. Every row gives one row. A NULL page is
    empty. Pages without a URL count as one host. A page gives what neither its neighbours nor its markup
    rule out; text in an article element stays even if a neighbour has it, and so does text in a main
    element if less than a tenth of it would be left. Equal copies of a page under one URL are compared
    with other pages only.
    """
    url = F.coalesce("url", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.md5(F.concat(url, F.lit("\n"), F.coalesce("html", F.lit("")))).alias("page"))
    host = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    path = F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*", "")
    around = (
        keyed.select(host.alias("host"), path.alias("path"), "page", "html", F.lit(0).alias("slot"))
        .mapInArrow(_by_page(_surroundings, "html", [pa.field("hashes", pa.list_(pa.int64()))]), "host string, path string, page string, slot int, hashes array<bigint>")
        .dropDuplicates(["page"])
    )
    order = ["host", "path", "page"]
    sorted_pages = staged(around, "page-lines").repartitionByRange(*order).sortWithinPartitions(*order)
    near = staged(sorted_pages.withColumn("slot", F.spark_partition_id()).select(*PAGE).mapInArrow(_compare_neighbours(False), PAGE_SCHEMA), "shared-lines")
    # Two pages of each partition, which one task can hold.
    edges = near.filter("slot is not null").repartition(1).sortWithinPartitions(*order, "slot").mapInArrow(_compare_neighbours(True), PAGE_SCHEMA)
    shared = near.filter("slot is null").union(edges).groupBy("page").agg(F.array_distinct(F.flatten(F.collect_list("hashes"))).alias("shared"))
    fields = [pa.field("text", pa.string()), pa.field("n_shared", pa.int64())]
    joined = keyed.join(shared, "page", "left").select("page_id", "url", "html", "shared")
    return joined.mapInArrow(_by_page(_main_text, "shared", fields), "page_id bigint, url string, text string, n_shared bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: page_id, url, text (its main text, empty if none) and n_chars."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet")).selectExpr("page_id", "url", "text", "char_length(text) as n_chars", "n_shared")
