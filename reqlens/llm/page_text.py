"""Main text of web pages, by differencing each page with its nearest neighbour.

Pages of a host that lie next to each other by URL path share a template. Their
text lines are aligned by their longest common subsequence, and what both pages
show is template and goes. The markup is a check after it: shared lines of an
article element stay, since articles may quote each other, and lines in navigation,
forms, notices, adverts or comments go, since some differ on every page.
"""

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import shared

# Pages in a range, on average, and the most ranges; with more pages the ranges grow.
RANGE, MOST_RANGES = 200, 100_000
DROPPED, OPEN, ARTICLE = 0, 1, 2
_PAGE = "host string, part int, path string, page_id long, url string, marks binary, kinds binary, lines binary"

# Elements whose content is never shown as text.
_RAW = "script|style|noscript|template|svg|iframe|object|title|textarea|select"
# Elements that never hold main text.
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
# Classes, ids and roles that mark menus, notices, adverts and comments: whole names, made of nothing but these words.
_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe"
    r"|contentinfo|complementary)"
)
_ASIDE_NAME = re.compile(rf"(?:(?:site|page|main)[_-])?{_WORD}(?:[_-]{_WORD})*", re.I)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags that never close run to the end of the page, so no tag is tried twice and reading takes linear time.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<",
    re.I | re.S,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Line(NamedTuple):
    text: str
    kind: int


class Place(NamedTuple):
    """Where text stands: the number of the innermost element that marks it as template, or 0, and whether an article is open."""

    aside: int = 0
    in_article: bool = False


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE or (name == "header" and not in_article):
        return True
    names = (one for found in _NAMED.findall(attributes) for one in "".join(found).split())
    return any(map(_ASIDE_NAME.fullmatch, names))


def text_lines(html: str) -> list[Line]:
    """Text of every block of a page, in order, with white space made single and references decoded.

    A line is ``ARTICLE`` inside an article or main element, ``DROPPED`` inside
    an element that never holds main text, and ``OPEN`` elsewhere. No element that
    holds the page's main element drops its text. Without a main element, the same
    goes for the articles that stand in the fewest such elements.
    """
    lines: list[tuple[str, Place]] = []
    stack: list[tuple[str, Place]] = []
    opened = Counter[str]()
    words: list[str] = []
    place = Place()
    asides = [(0, 0)]  # for each number, the element around it and how many there are in all
    best, holders = (True, len(html)), set[int]()

    def close_block() -> None:
        if text := " ".join(unescape("".join(words)).split()):
            lines.append((text, place))
        words.clear()

    for token in _TOKEN.finditer(html):
        name = (token[3] or "").lower()
        if not name:
            if token[1]:
                close_block()
            elif token[0][0] != "<" or token[0] == "<":
                words.append(token[0])
            continue
        if name not in _INLINE:
            close_block()
        if token[2]:
            if opened[name]:
                inner_name = None
                while inner_name != name:
                    inner_name, outer = stack.pop()
                    opened[inner_name] -= 1
                if outer != place:
                    close_block()
                place = outer
        elif name not in _EMPTY and not token[4].endswith("/"):
            if name == "p" and stack and stack[-1][0] == "p":  # a new paragraph ends an open one
                place = stack.pop()[1]
                opened["p"] -= 1
            inner = place
            if name not in ("html", "body") and _is_aside(name, token[4], place.in_article):
                inner = Place(len(asides), place.in_article)
                asides.append((place.aside, asides[place.aside][1] + 1))
            if name in ("article", "main"):
                inner = Place(inner.aside, True)
                rank = name != "main", asides[inner.aside][1]
                if rank < best:
                    best, holders = rank, set()
                if rank == best:
                    holders.add(inner.aside)
            if inner != place:
                close_block()
            if inner != place or name not in ("p", "li", "b", "i"):
                stack.append((name, place))
                opened[name] += 1
            place = inner
    close_block()
    for aside in list(holders):
        while (aside := asides[aside][0]) not in holders and aside:
            holders.add(aside)
    holders.add(0)
    return [Line(text, DROPPED if at.aside not in holders else ARTICLE if at.in_article else OPEN) for text, at in lines]


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    places: dict[int, list[int]] = {}
    for j, mark in enumerate(b):
        places.setdefault(mark, []).append(j)
    ends: list[int] = []
    links: list[tuple] = []
    for i, mark in enumerate(a):
        for j in reversed(places.get(mark, ())):
            at = bisect_left(ends, j)
            link = (i, links[at - 1] if at else None)
            ends[at : at + 1], links[at : at + 1] = [j], [link]
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _order(page_id: int | None, url: str | None, marks: bytes) -> tuple:
    """A page's place among those of its path, and its marks."""
    return page_id is not None, page_id or 0, url is not None, url or "", marks


class Edges:
    """The two smallest paths of some pages, each with its first page, and the largest path with its last page."""

    def __init__(self):
        self.firsts: dict[str, tuple] = {}
        self.last: tuple[str, tuple] | None = None

    def add(self, path: str, page: tuple) -> None:
        self.firsts[path] = min(self.firsts.get(path, page), page)
        if len(self.firsts) > 2:
            del self.firsts[max(self.firsts)]
        self.last = max(self.last or (path, page), (path, page))


def _read_pages(splits):
    """Pages as lines, each with the number of the range that holds its host and path.

    At the end come, without lines, the pages that others may need as neighbours:
    the first two paths of each host in a range, for the pages of the first one,
    and the paths next to a border inside a host, for the range beyond it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _PAGE.split(", ")]
        edges: dict[tuple[str, int], Edges] = {}
        for batch in batches:
            marks, kinds, texts = [], [], []
            for html in batch.column(4).to_pylist():
                lines = text_lines(html or "")
                marks.append(b"".join(zlib.crc32(line.text.encode()).to_bytes(4, "little") for line in lines))
                kinds.append(bytes(line.kind for line in lines))
                texts.append(zlib.compress("\n".join(line.text for line in lines if line.kind).encode(), 6))
            parts = []
            for host, path, page, url, mark in zip(*(c.to_pylist() for c in batch.columns[:4]), marks, strict=True):
                parts.append(bisect_right(splits.value, (host, path)))
                edges.setdefault((host, parts[-1]), Edges()).add(path, _order(page, url, mark))
            arrays = [batch.column(0), pa.array(parts, pa.int32()), *batch.columns[1:4]]
            arrays += [pa.array(x, pa.binary()) for x in (marks, kinds, texts)]
            yield pa.RecordBatch.from_arrays(arrays, names)
        rows = []
        for (host, part), edge in edges.items():
            firsts = sorted(edge.firsts.items())
            sent = [(part, *first) for first in firsts]
            if part and splits.value[part - 1][0] == host:
                sent.append((part - 1, *firsts[0]))
            if part < len(splits.value) and splits.value[part][0] == host:
                sent.append((part + 1, *edge.last))
            for to, path, (known, page, named, url, marks) in sent:
                rows.append((host, to, path, page if known else None, url if named else None, marks, None, None))
        if rows:
            kinds = [pa.string(), pa.int32(), pa.string(), pa.int64(), pa.string(), *[pa.binary()] * 3]
            columns = zip(zip(*rows, strict=True), kinds, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in columns], names)

    return read


def _marks(packed: bytes) -> list[int]:
    return memoryview(packed).cast("I").tolist()


def _main_text(row: tuple, neighbour: list[int] | None) -> tuple:
    """A page's text without what it shares with its neighbour."""
    *_, page, url, marks, kinds, lines = row
    shared = common_lines(_marks(marks), neighbour) if neighbour else set()
    texts = iter(zlib.decompress(lines).decode().split("\n"))
    shown = [(next(texts), place, kind) for place, kind in enumerate(kinds) if kind]
    return page, url, " ".join(t for t, place, kind in shown if kind == ARTICLE or place not in shared)


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main texts of pages that come sorted by host and path, after the neighbours from outside their range.

    A page's neighbour is the nearest one of another path: the path before, or
    for pages of the host's first path the one after.
    """

    def of_host(pages: Iterator[tuple]) -> Iterator[tuple]:
        others, path, last, neighbour = [], None, None, None
        for row in pages:
            if row[6] is None:
                others.append((row[2], _order(*row[3:6])))
                continue
            if path is None:
                before = max((other for other in others if other[0] < row[2]), default=None)
                nearest = before or min((other for other in others if other[0] > row[2]), default=None)
                neighbour = _marks(nearest[1][-1]) if nearest else None
            elif row[2] != path:
                neighbour = last
            path, last = row[2], _marks(row[5])
            yield _main_text(row, neighbour)

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    texts = (text for _, pages in groupby(rows, key=lambda row: row[:2]) for text in of_host(pages))
    while some := list(islice(texts, 1000)):
        kinds = pa.int64(), pa.string(), pa.string()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*some, strict=True), kinds, strict=True)], ["page_id", "url", "text"]
        )


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    Blocks are joined by one space. A null page has an empty text. Pages without
    a host in their URL count as one host, and a page that is alone on its host
    is cleaned by its markup only. Tasks work on ranges of the pages sorted by host
    and path, and each range is given the pages next to its borders.
    """
    url = F.coalesce(F.lower(F.col(url_col)), F.lit(""))
    host, path = (F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://([^/?#]*)([^?#]*)", k) for k in (1, 2))
    rows = pages.select(
        host.alias("host"),
        F.regexp_replace(path, r"(/|/?index)?(\.html?)?$", "").alias("path"),
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("html"),
    )
    gap = max(RANGE, rows.count() // MOST_RANGES)
    drawn = rows.filter(F.pmod(F.xxhash64("host", "path"), F.lit(gap)) == 0).select("host", "path").distinct()
    splits = shared(pages, sorted(tuple(row) for row in drawn.collect()))  # at most about MOST_RANGES rows
    return (
        rows.mapInArrow(_read_pages(splits), _PAGE)
        .repartition("part")
        .sortWithinPartitions("part", "host", F.col("kinds").isNotNull(), "path", "page_id", "url")
        .mapInArrow(_difference, "page_id long, url string, text string")
    )
