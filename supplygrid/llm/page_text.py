"""The main text of web pages, found by what the pages of a host have in common.

Each page is parsed and its containers are scored by how much text outside links they hold;
the smallest one that still holds nearly all of it, with its headline, is the page's own
guess.  Its path of tags and classes, with numbers generalised, is a vote for that path on
the page's host.  Every path with a twentieth of its host's votes wins, and all pages are read
again by the winning paths: a page whose guess did not win takes the most popular winner that
it has.  So short or odd pages follow the layout that the other pages of their host reveal.

Menus, headers, footers, sidebars, notices, adverts, forms, comments and the like are known by
their tags, roles and class names and never count or show.  A header inside an article
belongs to it.

Defined results: null and empty pages give empty text; a page without a host, or with none of
the winning paths, uses its own guess; repeated rows give a row each; an empty table gives an
empty result; other columns of the input are not read, whatever their names.  Long pages are
parsed whole, one at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import text_blocks
from .tables import BROADCAST_ROWS, stored

#: Share of the page's text that its main container holds at least.
LEAST_COVER = 0.8
#: Share of the host's votes from which on a path wins, so a host has 20 winners at most.
LEAST_VOTES = 0.05
#: Copies of the winners' table, and parts of each host, where it is too large to broadcast.
HOST_PARTS = 16

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
CONTAINERS = set("article blockquote body div main section td".split())
#: An opening tag ends an open one of these, unless one of the fences stands between them.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {tag: (set(ended.split()), set(fences.split())) for tag, (ended, fences) in ENDS.items()}
DROPPED_TAGS = set("""aside audio button canvas dialog footer form head iframe nav noscript object script select style svg
template textarea video""".split())
DROPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
DROPPED_NAMES = set("""ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo
recommended related share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
#: Class names that only say what stands elsewhere on the page.
_REMARK = re.compile(r"^(no|has|with|without)[-_]", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=1 << 16)
def _kind(tag: str, classes: str, name: str, role: str) -> tuple[str, bool, bool]:
    """An element's part of the path, whether it is dropped, and whether it is a header."""
    names = classes.split()
    label = ".".join([tag] + [re.sub(r"\d+", "#", c) for c in names])
    if tag in ("html", "body"):  # Their classes describe the page, not the layout.
        return tag, False, False
    if tag in ("article", "main"):
        return label, False, False
    parts = {p.lower() for c in [*names, name] if not _REMARK.match(c) for p in _NAME_PARTS.findall(c)}
    return label, tag in DROPPED_TAGS or role in DROPPED_ROLES or bool(parts & DROPPED_NAMES), tag == "header" or "header" in parts


class Page(HTMLParser):
    """A page as elements (parents before children) and blocks of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.labels, self.parents, self.dropped = [""], [""], [0], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters outside links
        self._stack, self._open, self._links = [0], Counter(), 0
        self._text: list[str] = []
        self._plain = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._stack[-1], text, self._plain))
        self._text, self._plain = [], 0

    def _pop(self, size: int) -> None:
        while len(self._stack) > size:
            tag = self.tags[self._stack.pop()]
            self._open[tag] -= 1
            self._links -= tag == "a"

    def _close_open(self, ended: set[str], fences: set[str]) -> None:
        for place in range(len(self._stack) - 1, 0, -1):
            tag = self.tags[self._stack[place]]
            if tag in ended:
                return self._pop(place)
            if tag in fences:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if self._open["p"]:
                self._close_open({"p"}, BLOCKS - {"p"})
        elif tag in VOID or tag in ("td", "th"):
            self._text.append(" ")
        if tag in VOID:
            return
        if tag in ENDS:
            self._close_open(*ENDS[tag])
        own, above = dict(attrs), self._stack[-1]
        label, dropped, header = _kind(tag, own.get("class") or "", own.get("id") or "", (own.get("role") or "").lower())
        if header and not dropped:
            dropped = not (self._open["article"] or self._open["main"])
        self._stack.append(len(self.tags))
        self._open[tag] += 1
        self._links += tag == "a"
        self.tags.append(tag)
        self.labels.append(label)
        self.parents.append(above)
        self.dropped.append(self.dropped[above] or dropped or "hidden" in own)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # A slash ends no element in HTML.

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if not self._open[tag]:
            return
        fences = set() if tag in BLOCKS or tag in DROPPED_TAGS else BLOCKS
        for place in range(len(self._stack) - 1, 0, -1):
            found = self.tags[self._stack[place]]
            if found == tag:
                return self._pop(place)
            if found in fences:
                return

    def handle_data(self, data: str) -> None:
        if not self.dropped[self._stack[-1]]:
            self._text.append(data)
            if not self._links:
                self._plain += len(data)

    def main_container(self) -> tuple[int, int]:
        """The element that holds the page's text and headline, and the text's length."""
        size, heads = [0] * len(self.tags), [int(t == "h1" and not d) for t, d in zip(self.tags, self.dropped)]
        for element, _, plain in self.blocks:
            size[element] += plain
        for i in range(len(size) - 1, 0, -1):
            size[self.parents[i]] += size[i]
            heads[self.parents[i]] += heads[i]
        if not size[0]:
            return 0, 0
        # Such elements lie in each other, as each holds more than half; the last one is the deepest.
        best = max((i for i in range(len(size)) if self.tags[i] in CONTAINERS and size[i] >= LEAST_COVER * size[0]), default=0)
        above = [best]
        while above[-1]:
            above.append(self.parents[above[-1]])
        article = [i for i in above if self.tags[i] == "article"]
        headed = [i for i in above if heads[i] and self.tags[i] in CONTAINERS - {"body"}]
        return (article or headed or [best])[0], size[0]

    def path(self, element: int) -> str:
        labels = []
        while element:
            labels.append(self.labels[element])
            element = self.parents[element]
        return "/".join(reversed(labels))

    def places(self, path: str) -> list[int]:
        """All elements at a path."""
        at = {0}
        labels = path.split("/") if path else []
        depth = [0] * len(self.tags)
        for i in range(1, len(self.tags)):
            above = self.parents[i]
            depth[i] = depth[above] + 1
            if above in at and depth[i] <= len(labels) and self.labels[i] == labels[depth[i] - 1]:
                at.add(i)
        return sorted(i for i in at if depth[i] == len(labels))

    def text(self, elements: list[int]) -> str:
        """The blocks inside the given elements, one a line."""
        inside = [False] * len(self.tags)
        for i in elements:
            inside[i] = True
        for i in range(1, len(inside)):
            inside[i] = inside[i] or inside[self.parents[i]]
        return "\n".join(text for element, text, _ in self.blocks if inside[element])


def main_text(html: str | None, winners: list[str]) -> str:
    """A page's main text by the winning paths of its host, most popular first."""
    if not html:
        return ""
    page = Page(html)
    guess, _ = page.main_container()
    if page.path(guess) in winners:
        return page.text([guess])
    return next(filter(None, (page.text(page.places(p)) for p in winners)), None) or page.text([guess])


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))


def winning_paths(pages: DataFrame) -> DataFrame:
    """``host`` and its winning ``paths``, most votes first (ties by name).  A page's vote
    weighs up to 100, less the fewer characters it has."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            found = []
            for html in block.column("html").to_pylist():
                page = Page(html)
                element, size = page.main_container()
                found.append((page.path(element), 100 * size // (size + 200)))
            yield pa.RecordBatch.from_arrays(
                [block.column("host"), pa.array([p for p, _ in found], pa.string()), pa.array([v for _, v in found], pa.int64())],
                ["host", "path", "votes"])

    cast = _with_host(pages).where("host is not null and html is not null").select("host", "html").mapInArrow(
        vote, "host string, path string, votes long")
    votes = stored(cast.groupBy("host", "path").agg(F.sum("votes").alias("votes")).where("votes > 0"), "page-path-votes")
    every = votes.groupBy("host").agg(F.sum("votes").alias("all_votes"))
    won = votes.join(every, "host").where(F.col("votes") >= LEAST_VOTES * F.col("all_votes"))
    return won.groupBy("host").agg(F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("less"), "path"))).alias("won")).select(
        "host", F.col("won.path").alias("paths"))


def extracted(pages: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    The winners are sent to every task if they have ``broadcast_rows`` hosts at most.
    Otherwise pages are joined to them by host and part of the host, so that a large host
    is spread over several tasks."""
    winners = stored(winning_paths(pages), "page-paths")
    hosted = _with_host(pages)
    if winners.count() <= broadcast_rows:
        joined = hosted.join(F.broadcast(winners), "host", "left")
    else:
        parts = winners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        part = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int")
        joined = hosted.withColumn("part", part).join(parts, ["host", "part"], "left")
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = [main_text(h, p or []) for h, p in zip(block.column("html").to_pylist(), block.column("paths").to_pylist())]
            yield pa.RecordBatch.from_arrays([block.column("page_id"), block.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return joined.select("page_id", "url", "html", "paths").mapInArrow(extract, schema)
