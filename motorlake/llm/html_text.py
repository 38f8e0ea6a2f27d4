"""Main text of web pages by a site style tree.

The pages of a host are merged by the style of their regions, the path of tags, classes and ids that leads
to them, with paragraphs as leaves.  A region whose content and layout hardly change from page to page has low
entropy: it belongs to the site, not to the page, and its branch is removed.  So is a paragraph that stands on many
pages beside other text each time.  Markup that names a menu, an advert or comments decides by itself; an article or
main element is a hint that its regions need less entropy to stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.groups import attach, store

# A region is removed below this importance (0: always the same, 1: never): outside of the elements that mark main
# text, in <main>, and in <article>; a paragraph below the last one.
MIN_IMPORTANCE = (0.3, 0.2, 0.1)
MIN_LINE_IMPORTANCE = 0.2
# Entropy granted beforehand, since few pages prove little: what two pages share may still be their own.
PRIOR = 0.45

_NO_TEXT = frozenset("head script style noscript template iframe object svg math canvas audio video select button textarea option form nav aside footer dialog menu".split())
_IN_HEAD = frozenset("title meta link style script base noscript template".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table thead tbody tfoot tr td th caption figcaption figure hr".split())
# Words of a class, id or role that mark what is not the page's own text, words that only say where or in what form
# such a part stands, and words after which a name describes the layout around the text.
_SITE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo promotion menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar widget widgets footer cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription "
    "signup login search share sharing sharedaddy social related recommended comment comments comentarios reply replies respond discussion disqus pagination pager copyright "
    "toolbar complementary contentinfo hidden".split())
_PLACE_WORDS = frozenset(
    "post posts article articles page site user reader global main top bottom left right first second primary secondary sticky floating inner outer unit units slot slots list lists item items "
    "box area bar block section thread form field button buttons icon icons link links container wrapper wrap panel group row text title".split())
_LAYOUT_WORDS = frozenset("with has no without layout".split())
_HEADER_NAMES = frozenset("header masthead topbar site-header page-header main-header header-bar header-wrapper header-container".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# A tag that the end of a truncated page cuts off.
_CUT_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def names_site_part(name: str) -> bool:
    """Whether a class, id or role is made up of words for a part of the site, such as ``post-comments`` or ``ad-unit``.

    A name with any other word, such as ``alert-levels``, may just as well come from the text's subject.
    """
    words = {w.lower() for w in _NAME_WORDS.findall(name)}
    return bool(words & _SITE_WORDS) and not words - _SITE_WORDS - _PLACE_WORDS and not words & _LAYOUT_WORDS


def is_site_part(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element's class, role or id says that it belongs to the site rather than to the text.

    Ids of headings are made from their titles, and inline classes inside an article colour code or mark terms, so
    neither says anything about the site.
    """
    if tag in ("html", "body", "main", "article") or (in_article and tag in _INLINE):
        return False
    names = [n for k in ("class", "role", *(() if tag in _HEADINGS else ("id",))) for n in (attrs.get(k) or "").split()]
    return any(names_site_part(n) or (not in_article and n.lower() in _HEADER_NAMES) for n in names)


class PageReader(HTMLParser):
    """Splits a page into blocks ``(region, rank, text)``; the rank is 2 in an article, 1 in <main>, else 0."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]  # tag, region, rank, left out
        self.blocks: list[tuple[int, int, str]] = []
        self.paragraphs: set[int] = set()  # positions of blocks that are no heading, list item or table cell
        self.layout: dict[int, int] = {}
        self.pieces: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text:
            if self.stack[-1][0] == "p" or self.stack[-1][0] not in _TEXT:
                self.paragraphs.add(len(self.blocks))
            self.blocks.append((*self.stack[-1][1:3], text))

    def pop_to(self, tags: set[str], stop: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``stop`` stands before it."""
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] in tags:
                del self.stack[at:]
                return
            if self.stack[at][0] in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag == "br":
                self.pieces.append(" ")
            elif tag == "hr":
                self.flush()
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if tag in _INLINE and not names:
            return
        if tag not in _INLINE:
            self.flush()
            if self.stack[-1][0] == "head" and tag not in _IN_HEAD:
                self.stack.pop()
            if self.stack[-1][0] == "p":
                self.stack.pop()
            if tag in _CLOSES:
                self.pop_to(*_CLOSES[tag])
        _, region, rank, out = self.stack[-1]
        words = {w.lower() for w in _NAME_WORDS.findall(names)} if names else frozenset()
        if tag in _NO_TEXT or (tag == "header" and not rank) or (names and is_site_part(tag, dict(attrs), rank > 0)):
            out = True
        if tag in _INLINE and not out:
            return
        if tag not in _TEXT:
            region = crc32(f"{tag} {' '.join(sorted(words))}".encode(), region)
        else:
            self.layout[region] = crc32(tag.encode(), self.layout.get(region, 0))
        self.stack.append((tag, region, max(rank, {"main": 1, "article": 2}.get(tag, 0)), out))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        self.pop_to({tag}, {"body"} if tag in _INLINE else set())

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][3]:
            self.pieces.append(data)


def read_page(html: str) -> tuple[list[tuple[int, int, str]], dict[int, int], set[int]]:
    """Blocks of the page that its markup does not give to the site, the layout of each region, and which blocks are paragraphs."""
    reader = PageReader()
    reader.feed(_CUT_TAG.sub("", html))
    reader.close()
    reader.flush()
    return reader.blocks, reader.layout, reader.paragraphs


_SCHEMA = ("blocks array<struct<region: long, line: long, text: string>>, regions array<struct<region: long, rank: long, content: long, layout: long>>, "
           "lines array<struct<line: long, beside: long, also: long>>")


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, region, line = (pa.list_(pa.struct([(n, pa.string() if n == "text" else pa.int64()) for n in names.split()]))
                           for names in ("region line text", "region rank content layout", "line beside also"))
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            blocks, regions, lines = [], [], []
            for html in part.column(2).to_pylist():
                found, layout, paragraphs = read_page(html)
                contents: dict[tuple[int, int], int] = {}
                hashes = [crc32(text.encode()) for _, _, text in found]
                for (at, rank, _), h in zip(found, hashes):
                    contents[at, rank] = crc32(h.to_bytes(4), contents.get((at, rank), 0))
                blocks.append([(at, h, text) for (at, _, text), h in zip(found, hashes)])
                regions.append([(at, rank, c, layout.get(at, 0)) for (at, rank), c in contents.items()])
                longest = sorted(paragraphs, key=lambda k: (-len(found[k][2]), k))[:3]
                others = {k: [hashes[o] for o in longest if o != k] or [0] for k in paragraphs}
                lines.append([(hashes[k], o[0], o[min(1, len(o) - 1)]) for k, o in sorted(others.items())])
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(blocks, block), pa.array(regions, region), pa.array(lines, line)],
                                             ["key", "url", "blocks", "regions", "lines"])


def unimportant_regions(pages: DataFrame) -> DataFrame:
    """(host, region): regions whose content and layout are nearly the same on all pages of the host.

    Importance is the entropy of a region's contents, or of its layouts if that is larger, divided by that of
    a region which differs on every page.  Regions of articles are judged too, by a lower bound.
    """
    seen = pages.select("host", F.explode("regions").alias("r")).select("host", "r.region", "r.rank", F.explode(F.array(
        F.struct(F.lit("content").alias("kind"), F.col("r.content").alias("value")),
        F.struct(F.lit("layout").alias("kind"), F.col("r.layout").alias("value")))).alias("v"))
    counts = seen.groupBy("host", "region", "rank", "v.kind", "v.value").agg(F.count("*").alias("n"))
    spread = counts.groupBy("host", "region", "rank", "kind").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"))
    importance = F.max((F.log("pages") - F.col("same") / F.col("pages") + PRIOR) / (F.log("pages") + PRIOR))
    least = F.element_at(F.array(*map(F.lit, MIN_IMPORTANCE)), F.col("rank").cast("int") + 1)
    return spread.groupBy("host", "region", "rank").agg(importance.alias("importance")).filter(F.col("importance") < least).select("host", "region")


def unimportant_lines(pages: DataFrame) -> DataFrame:
    """(host, line): paragraphs that many pages of the host repeat beside other text each time.

    The other text is the page's two longest paragraphs besides this one.  Near copies of a page differ in one of them
    at most as a rule, so what they share does not look like the site's.
    """
    places = pages.select("host", F.explode("lines").alias("l")).select("host", "l.*")
    repeated = places.groupBy("host", "line").agg(F.least(F.count_distinct("beside"), F.count_distinct("also")).alias("n")).filter("n > 1")
    known = repeated.join(pages.groupBy("host").agg(F.count("*").alias("pages")), "host")
    importance = (F.log("pages") - F.log(F.least("n", "pages")) + PRIOR) / (F.log("pages") + PRIOR)
    return known.filter(importance < MIN_LINE_IMPORTANCE).select("host", "line")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url``, the main ``text`` of every page and its length ``n_chars``.

    Blocks stand in page order, one to a line, with white space reduced to single spaces.  A page that is NULL,
    empty or without text of its own gets an empty text.  Pages without a valid address are compared with each
    other.  Every row has its result, repeated rows too.  Other columns are not read.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    kind = rows.schema["key"].dataType.simpleString()
    host = F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    parsed = store(rows.mapInArrow(_read_pages, f"key {kind}, url string, {_SCHEMA}").withColumn("host", host), "pages")
    # Pages of equal content count once, so copies of a page do not make its text look like the site's.
    pages = store(parsed.select("host", "regions", "lines").distinct(), "distinct-pages")
    parts = unimportant_regions(pages).withColumn("line", F.lit(None).cast("long")).unionByName(unimportant_lines(pages).withColumn("region", F.lit(None).cast("long")))
    sizes = parsed.groupBy("host").agg(F.count("*").alias("n"))
    site = store(parts.groupBy("host").agg(F.collect_set("region").alias("regions"), F.collect_set("line").alias("lines")).join(sizes, "host"), "site-parts")
    judged = attach(parsed.select("key", "url", "host", "blocks"), site, "host", "n", parsed.count(), "key")
    own = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("regions", b["region"]) | F.array_contains("lines", b["line"]), F.lit(False)))
    text = F.array_join(F.transform(own, lambda b: b["text"]), "\n")
    return judged.select(F.col("key").alias(key), F.col("url").alias(url), text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
