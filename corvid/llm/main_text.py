"""Main text of web pages, by wrappers inferred per host.

A page is read as a stream of text blocks, each with the trail of elements it stands in.
Neighbouring blocks with one trail fold into a slot, and slots that come again in the same
order into a repeated group.  The streams of one host are aligned one after another: slots
that both have stay, slots that only one has become optional.  The result is the host's
wrapper, a regular expression without unions that its pages match.

Each slot keeps the lines that all of its pages have in common.  To read a page, its slots
are matched to those of the wrapper.  What lies in an article is kept, or else what isn't
mostly links wherever the host uses that trail, without the lines that all pages repeat in
the same slot, such as a notice below every article.

Streams are aligned within each task first, so a host with very many pages sends
one small wrapper per task.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import stored

# A quote only matters after an equals sign, and what is never closed ends with the page, so
# that every character is passed over once.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements within a line of text; all others start a new block.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that end when a sibling of their kind or another block begins.
_ENDED_BY_BLOCK = _HEADINGS | {"p"}
_ENDED_BY_SIBLING = set("li td th tr dd dt option".split())
#: Elements that never hold the article.
_ASIDE = set("head title nav header footer aside form button menu dialog iframe".split())
#: Words in class, id or role that tell the same, alone or with words of layout:
#: ``share-buttons`` is no part of the article, but ``social-history`` may be a chapter.
_ASIDE_WORDS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|login|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget"
)
_LAYOUT_WORDS = set(
    "area articles bar block bottom box btn button buttons center column container content entry global icon icons inner item items left "
    "links list logo main media mobile module outer page panel post posts primary right row secondary section signup site slot text top unit wrap wrapper".split()
)
#: Elements around the article itself.  Their classes tell of the page's layout, such as
#: ``right-sidebar`` or ``comments-open``, so the words above do not count there.
_WHOLE = set("html body main article".split())
_ARTICLE = {"main", "article"}

#: Slots in one repeated group.
GROUP_SLOTS = 64
#: Pages that must share a line before it counts as the host's, and the most that such lines
#: may make up of an article; beyond that the pages are copies of one another.
LEAST_PAGES = 5
MOST_REPEATED = 0.25
#: A wrapper forgets slots that fewer than one in this many pages have.
RARE = 200


class Block(NamedTuple):
    trail: int
    text: str
    linked: int
    in_article: bool
    is_heading: bool


class _Element(NamedTuple):
    name: str
    trail: int
    in_article: bool
    is_aside: bool


@dataclass
class Slot:
    """Text of one trail; ``fixed`` has the hashes of the lines that all ``pages`` share."""

    trail: int
    pages: int = 1
    size: int = 0
    linked: int = 0
    fixed: set[int] = field(default_factory=set)


def _is_aside(names: str) -> bool:
    for name in re.sub(r"([a-z])(?=[A-Z])", r"\1-", names).lower().split():
        words = [word for word in re.split(r"[^a-z]+", name) if len(word) > 1]
        telling = [_ASIDE_WORDS.fullmatch(word) is not None for word in words]
        if any(telling) and all(tells or word in _LAYOUT_WORDS for tells, word in zip(telling, words)):
            return True
    return False


def read_blocks(page: str) -> list[Block]:
    """The blocks of text outside menus, notices and the like, in page order."""
    blocks, text, linked, links, at = [], [], 0, 0, 0
    root = _Element("", 0, False, False)
    trail, is_open = [root], Counter()

    def close_block() -> None:
        nonlocal linked
        inner = trail[-1]
        words = "" if inner.is_aside else " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append(Block(inner.trail, words, linked, inner.in_article, inner.name in _HEADINGS))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        between = page[at : token.start()]
        at = token.end()
        text.append(between)
        linked += len(between) if links else 0
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if name == "a" else links
            if name == "br":
                text.append(" ")
            continue
        close_block()
        if token[2]:
            while is_open[name]:
                ended = trail.pop().name
                is_open[ended] -= 1
                if ended == name:
                    break
        elif name not in _EMPTY:
            if trail[-1].name in _ENDED_BY_BLOCK or (name in _ENDED_BY_SIBLING and trail[-1].name == name):
                is_open[trail.pop().name] -= 1
            if name in _ENDED_BY_SIBLING and trail[-1].name == name:
                is_open[trail.pop().name] -= 1
            names = " ".join("".join(x) for x in _NAMES.findall(token[4] or ""))
            outer = trail[-1]
            # A running checksum stands for the whole trail, however deep it is.
            place = zlib.crc32(f">{name} {re.sub(r'[0-9]+', '', names)}".encode("utf-8", "replace"), outer.trail)
            aside = outer.is_aside or name in _ASIDE or (name not in _WHOLE and bool(names) and _is_aside(names))
            trail.append(_Element(name, place, outer.in_article or name in _ARTICLE, aside))
            is_open[name] += 1
    text.append(page[at:])
    close_block()
    return blocks


def fold(blocks: Sequence[Block]) -> list[tuple[int, list[int]]]:
    """(trail, numbers of its blocks) per slot, repeated groups of slots folded into one."""
    slots: list[tuple[int, list[int]]] = []
    last: dict[int, int] = {}
    for number, block in enumerate(blocks):
        if slots and slots[-1][0] == block.trail:
            slots[-1][1].append(number)
            continue
        slots.append((block.trail, [number]))
        end = last.get(block.trail, -1) + 1
        width = len(slots) - end
        if end and width <= min(GROUP_SLOTS, end) and all(slots[end - n][0] == slots[-n][0] for n in range(1, width + 1)):
            for first, again in zip(slots[end - width : end], slots[end:]):
                first[1].extend(again[1])
            del slots[end:]
            last.update((slots[n][0], n) for n in range(end - width, end))
        else:
            last[block.trail] = len(slots) - 1
    return slots


def match(first: Sequence[int], second: Sequence[int]) -> list[tuple[int, int]]:
    """Places of equal trails in both, in order: the longest such run in which the n-th slot
    of a trail meets the n-th.  Takes n log n steps."""

    def numbered(trails: Sequence[int]) -> Iterator[tuple[int, int]]:
        seen: Counter = Counter()
        for trail in trails:
            seen[trail] += 1
            yield trail, seen[trail]

    places = {slot: at for at, slot in enumerate(numbered(first))}
    pairs = [(places[slot], at) for at, slot in enumerate(numbered(second)) if slot in places]
    # The longest rising run: for each length, the pair with the least end that reaches it.
    ends: list[int] = []
    reached: list[int] = []
    before = []
    for number, (place, _) in enumerate(pairs):
        length = bisect_left(ends, place)
        before.append(reached[length - 1] if length else -1)
        ends[length : length + 1] = [place]
        reached[length : length + 1] = [number]
    run = []
    at = reached[-1] if reached else -1
    while at >= 0:
        run.append(pairs[at])
        at = before[at]
    return run[::-1]


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def own_wrapper(blocks: Sequence[Block]) -> list[Slot]:
    """The wrapper of a single page.  Headings are never taken for a line of the host, as
    copies of an article share them."""
    slots = []
    for trail, numbers in fold(blocks):
        inside = [blocks[n] for n in numbers]
        fixed = {_hash(block.text) for block in inside if not block.is_heading}
        slots.append(Slot(trail, 1, sum(len(b.text) for b in inside), sum(b.linked for b in inside), fixed))
    return slots


def align(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """One wrapper for the pages of both."""
    merged: list[Slot] = []
    a = b = 0
    for at, there in [*match([slot.trail for slot in wrapper], [slot.trail for slot in other]), (len(wrapper), len(other))]:
        merged += wrapper[a:at] + other[b:there]
        if at < len(wrapper):
            x, y = wrapper[at], other[there]
            merged.append(Slot(x.trail, x.pages + y.pages, x.size + y.size, x.linked + y.linked, x.fixed & y.fixed))
        a, b = at + 1, there + 1
    most = max((slot.pages for slot in merged), default=0)
    return [slot for slot in merged if slot.pages * RARE >= most]


def article_text(blocks: Sequence[Block], wrapper: Sequence[Slot]) -> str:
    """The page's article, one line per block."""
    chosen = {n for n, block in enumerate(blocks) if block.in_article}
    slots = fold(blocks)
    if not chosen:
        size, linked = Counter(), Counter()
        for slot in [*wrapper, *own_wrapper(blocks)]:
            size[slot.trail] += slot.size
            linked[slot.trail] += slot.linked
        chosen = {n for n, block in enumerate(blocks) if 2 * linked[block.trail] <= size[block.trail]}
    repeated = set()
    for at, own in match([slot.trail for slot in wrapper], [trail for trail, _ in slots]):
        if wrapper[at].pages >= LEAST_PAGES and wrapper[at].fixed:
            repeated.update(n for n in slots[own][1] if n in chosen and not blocks[n].is_heading and _hash(blocks[n].text) in wrapper[at].fixed)
    if sum(len(blocks[n].text) for n in repeated) <= MOST_REPEATED * sum(len(blocks[n].text) for n in chosen):
        chosen -= repeated
    return "\n".join(blocks[n].text for n in sorted(chosen))


_SLOTS = "array<struct<trail:long,pages:long,size:long,linked:long,fixed:array<long>>>"
_WRAPPERS = pa.schema(
    [("host", pa.string()), ("wrapper", pa.list_(pa.struct([*((name, pa.int64()) for name in ("trail", "pages", "size", "linked")), ("fixed", pa.list_(pa.int64()))])))]
)


def _rows(wrappers: Iterable[tuple[str, list[Slot]]]) -> pa.RecordBatch:
    rows = [{"host": host, "wrapper": [vars(slot) | {"fixed": sorted(slot.fixed)} for slot in wrapper]} for host, wrapper in wrappers]
    return pa.RecordBatch.from_pylist(rows, schema=_WRAPPERS)


def _slots(rows: list[dict]) -> list[Slot]:
    return [Slot(**row | {"fixed": set(row["fixed"])}) for row in rows]


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host and batch."""
    for batch in batches:
        wrappers: dict[str, list[Slot]] = {}
        for host, page in zip(batch.column("host"), batch.column("html")):
            own = own_wrapper(read_blocks(page.as_py() or ""))
            wrappers[host.as_py()] = align(wrappers[host.as_py()], own) if host.as_py() in wrappers else own
        yield _rows(wrappers.items())


def _join_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = []
        for host, parts in zip(batch.column("host").to_pylist(), batch.column("parts")):
            wrapper = _slots(parts[0].as_py())
            for part in parts.values[1:] if len(parts) > 1 else []:
                wrapper = align(wrapper, _slots(part.as_py()))
            wrappers.append((host, wrapper))
        yield _rows(wrappers)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        known: dict[str, list[Slot]] = {}
        for host, page, wrapper in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("wrapper")):
            if host not in known:
                known[host] = _slots(wrapper.as_py() or [])
            texts.append(article_text(read_blocks(page.as_py() or ""), known[host]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["id", "url", "text", "n_chars"],
        )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and its ``wrapper`` (slots in order), from columns ``host`` and ``html``."""
    parts = pages.select("host", "html").mapInArrow(_infer, f"host string, wrapper {_SLOTS}")
    # In steps, so that no task gets all parts of a host that every task has met.
    for groups in (1024, 32, 1):
        grouped = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(groups)).alias("salt")).agg(F.collect_list("wrapper").alias("parts"))
        parts = grouped.select("host", "parts").mapInArrow(_join_wrappers, f"host string, wrapper {_SLOTS}")
    # A page needs only the lines that enough pages share.
    fixed = lambda slot: F.when(slot["pages"] >= LEAST_PAGES, slot["fixed"]).otherwise(F.array().cast("array<long>"))
    return parts.select("host", F.transform("wrapper", lambda slot: slot.withField("fixed", fixed(slot))).alias("wrapper"))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The article of each page: its blocks joined by line breaks, white space in a
    block turned into one space, character references decoded.

    Returns per input row the id, ``url``, ``text`` (empty if there is none) and
    ``n_chars``.  Null and empty pages give the empty text.  Pages without a readable
    host share one wrapper.  Elements, quotes and tags that are never closed end with the
    page.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_column, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host.alias("host"))
    # Stored wrappers have a known size: Spark sends them to the pages if they are small, and
    # else splits the pages of a busy host.
    joined = rows.join(stored(infer_wrappers(rows), "wrappers"), "host", "left").select("id", "url", "html", "host", "wrapper")
    return joined.mapInArrow(_extract, "id long, url string, text string, n_chars long").withColumnRenamed("id", id_column)


def run_page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
