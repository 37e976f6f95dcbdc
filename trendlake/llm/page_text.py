"""The main text of web pages, found by comparing each page with a neighbour of its site.

Pages are sorted by host and URL path, so every page lies next to the page whose
URL is nearest. The text lines of the two are aligned by their longest common
subsequence: shared lines are the site's furniture and are deleted. Markup
corrects the comparison: lines that a page marks as its article stay although
another page quotes them, and menus, adverts and the like go although they differ.
"""

from __future__ import annotations

import html as html_entities
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.session import new_run_dir

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+)>?|<[!?][^>]*>?""", re.DOTALL
)
_NAMING_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

# Elements that start a new line of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNREAD = frozenset("script style noscript template textarea title iframe svg canvas object".split())
_FURNITURE = frozenset("aside button dialog footer head menu nav select".split())
_MAIN = frozenset(["article", "main"])
# An opening tag of these closes the innermost block if it has the same name, as their end tags may be left out.
# Any block closes a paragraph.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# Class names, ids and roles that name furniture. Outside an article, the first or last part of a class or role is enough.
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent banner notice newsletter subscribe "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments share sharing social related popup "
    "modal toolbar masthead complementary contentinfo".split()
)
_COMMENT_NAMES = frozenset(["comment", "comments"])
_NEVER_FRAMES = _COMMENT_NAMES | {"newsletter", "subscribe"}
# Names with these parts say what a page has, not what the element is: ``has-sidebar``, ``comments-open``.
_STATE_STARTS, _STATE_ENDS = frozenset(["has", "with", "no", "without"]), frozenset(["open", "closed", "enabled", "disabled"])
# A named element with more of a page's unlinked text is its frame, not furniture. A form must also
# hold the page's heading, a menu or all of that text: a long sign-up form is no frame.
_FRAME_SHARE = 0.75
_FRAMED = frozenset(["h1", "nav", "menu"])


@dataclass(slots=True)
class Line:
    """A line of a page's text and what the markup says of it."""

    text: str
    main: bool  # inside the article
    furniture: bool  # inside a menu, an advert or the like
    linked: bool  # nothing but links


class _Place(NamedTuple):
    """Where text stands: inside an article, inside sure furniture, and the innermost element that may be furniture."""

    main: bool = False
    furniture: bool = False
    suspect: int | None = None


@dataclass(slots=True)
class _Reader:
    """Collects the lines of one page while its markup is read."""

    lines: list[Line] = field(default_factory=list)
    open: list[tuple[str, _Place]] = field(default_factory=list)
    names: Counter = field(default_factory=Counter)
    blocks: list[str] = field(default_factory=list)  # the open elements that are blocks
    around: list[int | None] = field(default_factory=list)  # for each suspect, the one that holds it
    suspects: list[int | None] = field(default_factory=list)  # for each line, its suspect
    forms: set[int] = field(default_factory=set)  # the suspects that are forms
    framing: set[int | None] = field(default_factory=set)  # those that hold a heading or a menu
    parts: list[str] = field(default_factory=list)
    plain: bool = False

    def place(self) -> _Place:
        return self.open[-1][1] if self.open else _Place()

    def text(self, value: str) -> None:
        self.parts.append(value)
        if not self.names["a"] and not value.isspace():
            self.plain = True

    def end_line(self) -> None:
        if self.parts:
            text = " ".join(html_entities.unescape("".join(self.parts)).split())
            if text:
                place = self.place()
                self.lines.append(Line(text, place.main, place.furniture, not self.plain))
                self.suspects.append(place.suspect)
            self.parts, self.plain = [], False

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            self.end_line()
        elif name == "br":
            self.parts.append(" ")
        if name == "body":
            self.close_all()
        elif self.blocks and name in _BLOCKS and (self.blocks[-1] == "p" or self.blocks[-1] == name in _SELF_CLOSING):
            self.end(self.blocks[-1])
        if name in _FRAMED:
            self.framing.add(self.place().suspect)
        if name not in _VOID:
            self.open.append((name, self.place_in(name, attributes)))
            self.names[name] += 1
            if name in _BLOCKS:
                self.blocks.append(name)

    def place_in(self, name: str, attributes: str) -> _Place:
        """The place of text in a new element."""
        place = self.place()
        exact, partly = _furniture_names(attributes) if attributes else (frozenset(), frozenset())
        if name in _MAIN:
            comment = exact & _COMMENT_NAMES or "comment" in partly
            return _Place(True, bool(comment) or place.furniture and name != "main")
        if name in _FURNITURE or name == "header" and not place.main or exact and place.main:
            return place._replace(furniture=True)
        if name in ("html", "body"):
            return place
        if "comments" in partly or partly & _NEVER_FRAMES and not place.main or exact & _NEVER_FRAMES:
            return place._replace(furniture=True)
        if name == "form" or (exact or partly) and not place.main:
            if name == "form":
                self.forms.add(len(self.around))
            self.around.append(place.suspect)
            return place._replace(suspect=len(self.around) - 1)
        return place

    def judge_suspects(self) -> None:
        """Mark the lines in suspect elements as furniture, unless the element frames the page."""
        sizes = [0] * len(self.around)
        total = 0
        for line, suspect in zip(self.lines, self.suspects, strict=True):
            if not line.linked and not line.furniture:
                total += len(line.text)
                if suspect is not None:
                    sizes[suspect] += len(line.text)
        for suspect in range(len(sizes) - 1, -1, -1):
            if self.around[suspect] is not None:
                sizes[self.around[suspect]] += sizes[suspect]
                if suspect in self.framing:
                    self.framing.add(self.around[suspect])
        furniture: list[bool] = []
        for suspect, (size, outer) in enumerate(zip(sizes, self.around, strict=True)):
            frame = size > _FRAME_SHARE * total and (suspect not in self.forms or suspect in self.framing or size == total)
            furniture.append(not frame or outer is not None and furniture[outer])
        for line, suspect in zip(self.lines, self.suspects, strict=True):
            line.furniture = line.furniture or suspect is not None and furniture[suspect]

    def end(self, name: str) -> None:
        if not self.names[name]:
            return
        if name in _BLOCKS:
            self.end_line()
        while self.open:
            last, _ = self.open.pop()
            self.names[last] -= 1
            if last in _BLOCKS:
                self.blocks.pop()
            if last == name:
                break

    def close_all(self) -> None:
        self.open.clear()
        self.blocks.clear()
        self.names.clear()


def _furniture_names(attributes: str) -> tuple[frozenset[str], frozenset[str]]:
    """The furniture names among the attributes: those that are a whole name, and first or last parts of others.

    Parts of an id don't count: ids name the subject of a section, such as ``related-work``.
    """
    exact, partly = set(), set()
    for attribute, value in _NAMING_ATTRIBUTE.findall(attributes):
        for name in value.lower().strip("\"'").split():
            parts = [part for part in re.split(r"[^a-z]+", name) if part]
            if parts and _FURNITURE_NAMES.issuperset(parts):
                exact.update(parts)
            elif parts and attribute.lower() != "id" and parts[0] not in _STATE_STARTS and parts[-1] not in _STATE_ENDS:
                partly |= _FURNITURE_NAMES & {parts[0], parts[-1]}
    return frozenset(exact), frozenset(partly)


def page_lines(page: str) -> list[Line]:
    """The lines of text of an HTML page: character references decoded, white space within a line made one space."""
    reader, at = _Reader(), 0
    while at < len(page):
        markup = _MARKUP.search(page, at)
        if not markup:
            reader.text(page[at:])
            break
        if markup.start() > at:
            reader.text(page[at : markup.start()])
        at, name = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            reader.end(name)
        elif name in _UNREAD and not markup[3].endswith("/"):
            closing = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
        elif name:
            reader.start(name, markup[3])
    reader.end_line()
    reader.judge_suspects()
    return reader.lines


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Positions in ``one`` of the longest common subsequence of two lists of lines.

    The nth occurrence of a line is only aligned with the nth in the other list, which
    keeps the work in proportion to the lines also where one line is repeated often.
    """
    places = {key: i for i, key in enumerate(_numbered(other))}
    ends: list[int] = []  # smallest last place in ``other`` of a common subsequence of each length
    tails: list[int] = []
    before: dict[int, int | None] = {}
    for i, key in enumerate(_numbered(one)):
        place = places.get(key)
        if place is None:
            continue
        length = bisect_left(ends, place)
        before[i] = tails[length - 1] if length else None
        ends[length : length + 1], tails[length : length + 1] = [place], [i]
    found, at = set(), tails[-1] if tails else None
    while at is not None:
        found.add(at)
        at = before[at]
    return found


def _numbered(lines: list[str]) -> list[tuple[str, int]]:
    seen: Counter = Counter()
    out = []
    for line in lines:
        out.append((line, seen[line]))
        seen[line] += 1
    return out


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    """A page's main text, one line per block, given the lines of a page of the same site or None."""
    shared = shared_lines([line.text for line in lines], [line.text for line in neighbour or ()])
    marked = any(line.main and not line.furniture for line in lines)

    def stays(i: int, line: Line) -> bool:
        if line.furniture:
            return False
        if i in shared:
            return line.main
        return line.main or not marked

    return "\n".join(line.text for i, line in enumerate(lines) if stays(i, line))


@dataclass(slots=True)
class _Page:
    host: str
    path: str
    lines: list[Line]

    def nearness(self, other: _Page | None) -> int:
        """Length of the common start of the paths, or -1 if the other page can't serve for comparison."""
        if other is None or other.host != self.host:
            return -1
        if len(other.lines) == len(self.lines) and all(a.text == b.text for a, b in zip(self.lines, other.lines, strict=True)):
            return -1
        return len(commonprefix([self.path, other.path]))


_KEY = ["page_host", "page_path", "page_hash"]
_RANGE_BYTES = 8_000_000


@dataclass(frozen=True)
class _Ranges:
    """Where the sorted pages are cut: the first key of each range, and for pages at the edges the ranges that need them too."""

    firsts: list[tuple]
    guests: dict[tuple, list[int]]


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the main text of each, in a column ``main_text``.

    Pages are sorted by host, URL path and content and dealt out in ranges, so a site of any size is spread over many
    tasks. A page is compared with the nearer one of the closest pages before and after it on its host that have
    another text; a range also gets those of its neighbours, so the result doesn't depend on the cuts. A page that is
    alone on its host is judged by its markup. A missing URL is a host of its own without a path; a missing page is
    empty and has the text ``''``. The cuts are found when this is called.
    """
    names = [name for name in pages.columns if name.lower() not in ("main_text", "page_range", "page_guest", *_KEY)]
    address = F.coalesce(F.col(url), F.lit(""))
    keyed = pages.select(
        *(F.col(f"`{name}`") for name in names),
        F.lower(F.regexp_extract(address, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("page_host"),
        F.regexp_extract(address, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)?([^?#]*)", 1).alias("page_path"),
        F.xxhash64(html).alias("page_hash"),
    )
    ranges = _ranges(keyed, html)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            rows, numbers, guests = [], [], []
            for row, key in enumerate(zip(*(batch.column(name).to_pylist() for name in _KEY), strict=True)):
                others = ranges.guests.get(key, []) if key not in sent else []
                if others:
                    sent.add(key)
                rows += [row] * (1 + len(others))
                numbers += [max(0, bisect_right(ranges.firsts, key) - 1), *others]
                guests += [False] + [True] * len(others)
            columns = [*batch.take(pa.array(rows, pa.int64())).columns, pa.array(numbers, pa.int32()), pa.array(guests, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "page_range", "page_guest"])

    dealt_schema = keyed.select("*", F.lit(0).alias("page_range"), F.lit(False).alias("page_guest")).schema
    dealt = keyed.mapInArrow(deal, dealt_schema).repartitionByRange(max(1, len(ranges.firsts)), "page_range")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: _Page | None = None
        alike: list[_Page] = []  # pages in a row with the same text, which wait for another one
        site, texts = None, []
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            for number, host, path, page in zip(*(batch.column(name).to_pylist() for name in ("page_range", *_KEY[:2], html)), strict=True):
                current = _Page(host, path, page_lines(page or ""))
                if alike and (site != (number, host) or current.nearness(alike[-1]) >= 0):
                    after = current if site == (number, host) else None
                    texts += [_compared(before, one, after) for one in alike]
                    before, alike = alike[-1] if after else None, []
                site = number, host
                alike.append(current)
            while waiting and len(texts) >= waiting[0].num_rows:
                yield _finished(waiting.pop(0), texts)
        texts += [_compared(before, one, None) for one in alike]
        for batch in waiting:
            yield _finished(batch, texts)

    def _finished(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        done = pa.array(texts[: batch.num_rows], pa.string())
        del texts[: batch.num_rows]
        found = pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), done], names=[*names, "main_text"])
        return found.filter(pc.invert(batch.column("page_guest")))

    schema = pages.select(*(F.col(f"`{name}`") for name in names), F.lit("").alias("main_text")).schema
    return dealt.sortWithinPartitions("page_range", *_KEY).mapInArrow(extract, schema)


def _ranges(keyed: DataFrame, html: str) -> _Ranges:
    """Cut the sorted pages into ranges of about equal size; only keys and digests of the pages' lines are sorted for it."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = ("\n".join(line.text for line in page_lines(page or "")) for page in batch.column(3).to_pylist())
            found = pa.array([xxhash.xxh3_128_digest(text.encode("utf-8", "replace")) for text in lines], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found, pc.binary_length(batch.column(3)).cast(pa.int64())], names=[*_KEY, "lines", "size"])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first and last page of a range, and on the host of each the closest one with another text."""
        first = second = last = other = None
        for batch in batches:
            for *key, lines in zip(*(batch.column(name).to_pylist() for name in (*_KEY, "lines")), strict=True):
                page = (*key, lines)
                first = first or page
                if second is None and page[0] == first[0] and lines != first[3]:
                    second = page
                if last and page[0] != last[0]:
                    other = None
                elif last and lines != last[3]:
                    other = last
                last = page
        if first:
            number = TaskContext.get().partitionId()
            rows = [(number, place, *page) for place, page in enumerate((first, second, last, other)) if page]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names=["number", "place", *_KEY, "lines"])

    spark = keyed.sparkSession
    folder = f"{new_run_dir(spark, 'page-keys')}/keys"
    key_schema = "page_host string, page_path string, page_hash bigint, lines binary"
    keyed.select(*_KEY, html).mapInArrow(digests, f"{key_schema}, size bigint").write.parquet(folder)
    keys = spark.read.parquet(folder)
    number = 1 + (keys.agg(F.sum("size")).first()[0] or 0) // _RANGE_BYTES
    cut = keys.repartitionByRange(number, *_KEY).sortWithinPartitions(*_KEY).mapInArrow(edges, f"number bigint, place bigint, {key_schema}")
    found: dict[int, list] = defaultdict(lambda: [None] * 4)
    for row in cut.collect():
        found[row.number][row.place] = _Edge((row.page_host, row.page_path, row.page_hash), bytes(row.lines))
    edges_in_order = [found[number] for number in sorted(found)]
    guests: dict[tuple, list[int]] = defaultdict(list)
    numbered = list(enumerate(edges_in_order))
    _invite([(number, first, [last, other]) for number, (first, _, last, other) in numbered], guests)
    _invite([(number, last, [first, second]) for number, (first, second, last, _) in reversed(numbered)], guests)
    return _Ranges([first.key for first, *_ in edges_in_order], dict(guests))


class _Edge(NamedTuple):
    key: tuple
    lines: bytes


def _invite(ranges: list[tuple[int, _Edge, list[_Edge | None]]], guests: dict[tuple, list[int]]) -> None:
    """Going through the ranges one way, give each the two closest pages of different text it has passed on its host.

    Each range comes with its number, the page met first, and the two closest such pages as seen from its far end.
    """
    passed: list[_Edge] = []
    for number, met, own in ranges:
        passed = [page for page in passed if page.key[0] == met.key[0]]
        for page in passed:
            guests[page.key].append(number)
        closest: list[_Edge] = []
        for page in [*filter(None, own), *passed]:
            if page.key[0] == own[0].key[0] and all(page.lines != other.lines for other in closest):
                closest.append(page)
        passed = closest[:2]


def _compared(before: _Page | None, page: _Page, after: _Page | None) -> str:
    nearest = max((before, after), key=page.nearness)
    return main_text(page.lines, nearest.lines if page.nearness(nearest) >= 0 else None)
