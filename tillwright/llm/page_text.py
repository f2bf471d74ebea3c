"""Main text of web pages.

Lines that a page shares with the page of the nearest URL path on its host belong to the site's frame: both pages' lines
are aligned by their longest common subsequence, and the shared ones go. Markup helps on both sides. Parts that it names as
menus, headers, footers, side bars, notices, adverts, forms, comments or code are no lines to begin with, as they may
differ from page to page; lines of a marked article stay although another article has them too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.ids import stored_ranges
from tillwright.llm.texts import small_batches
from tillwright.llm.urls import url_host, url_path

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

FRAME_TAGS = frozenset("nav header footer aside form menu dialog button select iframe svg head".split())
FRAME_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo
    cookie cookies footer header menu modal nav navbar navigation newsletter notice popup promo promotion related share
    sidebar social sponsored subscribe widget""".split())
MODIFIERS = frozenset("has hide is no with without".split())  # "has-sidebar" tells of a layout, it is no side bar
MAIN_TAGS = frozenset(["article", "main"])
INLINE_TAGS = frozenset("""a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup
    time tt u var wbr""".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Elements whose end tag may be missing: for each start tag, those that it ends, and those that it doesn't look past.
_WALLS = frozenset(["button", "object", "table"])
_LISTS = _WALLS | frozenset(["dl", "menu", "ol", "ul"])
_CELLS = frozenset(["caption", "colgroup", "td", "th"])
_ROWS = _CELLS | {"tr"}
ENDED_BY_START = {
    **dict.fromkeys("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form
        h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul""".split(),
                    (frozenset(["p"]), _WALLS)),
    "li": (frozenset(["li", "p"]), _LISTS),
    **dict.fromkeys(["dd", "dt"], (frozenset(["dd", "dt", "p"]), _LISTS)),
    **dict.fromkeys(["td", "th"], (_CELLS, frozenset(["table"]))),
    "tr": (_ROWS, frozenset(["table"])),
    **dict.fromkeys(["tbody", "tfoot", "thead"], (_ROWS | {"tbody", "tfoot", "thead"}, frozenset(["table"]))),
}


def _end(tags: list[str], ended: frozenset[str], walls: frozenset[str]) -> bool:
    """End the innermost open element that ``ended`` names with all that it holds, unless a wall lies between."""
    if not ended.isdisjoint(tags):
        for k in range(len(tags) - 1, -1, -1):
            if tags[k] in ended:
                del tags[k:]
                return True
            if tags[k] in walls:
                break
    return False


def _part_names(attributes: str) -> set[str]:
    """Words of an element's class, id and role, but for names that start with a modifier."""
    names = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(attributes)).lower().split()
    parts = [re.split("[_-]+", name) for name in names]
    return {word for words in parts if words[0] not in MODIFIERS for word in words}


def text_lines(page: str) -> list[tuple[bool, str]]:
    """Lines of a page outside its frame, and whether each lies in a marked article.

    An element of the frame ends with its end tag, with the element that holds it, or at a start tag that implies its end.
    One that is only named like a part of the frame ends where the page's ``main`` starts in it.
    """
    lines: list[tuple[bool, str]] = []
    line: list[str] = []
    tags: list[str] = []  # open elements, the innermost last
    frame, main = -1, 0   # place of the open element that is left out

    def close() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            lines.append((main > 0, text))
        line.clear()

    for token in _TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            if token[1] is None and not token[0].startswith(("<!", "<?")):
                if tags and tags[-1] == "head" and token[0].strip():
                    tags.pop()
                    frame = -1
                if frame < 0:
                    line.append(token[0])
            continue
        tag = tag.lower()
        if token[2]:
            _end(tags, frozenset([tag]), frozenset(tags) - INLINE_TAGS if tag in INLINE_TAGS else frozenset())
        else:
            if tags and tags[-1] == "head" and tag not in EMPTY_TAGS:
                tags.pop()
            while tag in ENDED_BY_START and _end(tags, *ENDED_BY_START[tag]):
                pass
        if frame >= len(tags) or (frame >= 0 and tag == "main" and tags[frame] not in FRAME_TAGS):
            frame = -1
        if not token[2] and tag not in EMPTY_TAGS:
            tags.append(tag)
        if frame >= 0:
            continue
        if tag in INLINE_TAGS and not _NAMES.search(token[4]):
            continue
        if not token[2] and tag not in EMPTY_TAGS and tag not in ("body", "html") \
                and (tag in FRAME_TAGS or (tag not in MAIN_TAGS and _part_names(token[4]) & FRAME_NAMES)):
            close()
            frame = len(tags) - 1
        elif tag not in INLINE_TAGS:
            close()
            if tag in MAIN_TAGS:
                main = max(0, main + (-1 if token[2] else 1))
    close()
    return lines


def shared_lines(own: list, other: list) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    Bit ``n`` of a row is 0 where the subsequence grows with place ``n`` of ``other``. Only every 256th row is kept, and the
    rows between are worked out again on the way back, so that two very long pages need little memory.
    """
    size, step = len(other), 256
    places: dict = {}
    for n, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << n
    full = (1 << size) - 1
    matched = [k for k, line in enumerate(own) if line in places]

    def rows(row: int, numbers: range) -> Iterator[int]:
        for k in numbers:
            common = row & places[own[matched[k]]]
            row = (row + common | row - common) & full
            yield row

    kept = [full]
    for start in range(0, len(matched) - step, step):
        *_, last = rows(kept[-1], range(start, start + step))
        kept.append(last)
    found, n = set(), size - 1
    for block in range(len(kept) - 1, -1, -1):
        start = block * step
        table = [kept[block], *rows(kept[block], range(start, min(start + step, len(matched))))]
        for k in range(len(table) - 1, 0, -1):
            while n >= 0 and table[k] >> n & 1:
                n -= 1
            if n >= 0 and table[k - 1] >> n & 1:
                found.add(matched[start + k - 1])
                n -= 1
    return found


def main_text(lines: list[str], main: list[bool], marks: list[int], near: list[int] | None) -> str:
    """The lines that the nearest page doesn't share, and those of the article; all lines if that leaves none.

    ``marks`` and ``near`` stand for the lines of the page and of the nearest one.
    """
    gone = shared_lines(marks, near) if near else ()
    return " ".join([line for k, line in enumerate(lines) if main[k] or k not in gone] or lines)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``html`` by ``lines`` and ``main``."""
    for batch in batches:
        found = [text_lines(page or "") for page in batch["html"].to_pylist()]
        lines = pa.array([[text for _, text in page] for page in found], pa.list_(pa.string()))
        main = pa.array([[marked for marked, _ in page] for page in found], pa.list_(pa.bool_()))
        kept = batch.drop_columns("html")
        yield pa.RecordBatch.from_arrays([*kept.columns, lines, main], [*kept.schema.names, "lines", "main"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("lines", "main", "marks", "near"))
        texts = [main_text(*page) for page in zip(*columns, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                          pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``marks`` of the page before each one in the order of host, path and id, as ``near``; a host's first page gets the next.

    The order is cut into ranges, so that a large host spans many tasks, and the pages on both sides of a cut are handed over
    it: the result doesn't depend on the number of ranges. Repeated rows count once, and pages without a host have no
    neighbour.
    """
    order = ["host", "path", "page_id"]
    ranged = stored_ranges(pages.where("host <> ''").groupBy(*order).agg(F.min("marks").alias("marks")), order)
    page, place = F.struct("host", "marks"), F.struct(*order)
    within, ranges = Window.partitionBy("_part").orderBy(*order), Window.orderBy("_part")
    ends = ranged.groupBy("_part").agg(F.min_by(page, place).alias("first"), F.max_by(page, place).alias("last")) \
        .select("_part", F.lag("last").over(ranges).alias("_last"), F.lead("first").over(ranges).alias("_first"))
    sides = ranged.withColumns({"_before": F.lag(page).over(within), "_after": F.lead(page).over(within)}).join(ends, "_part") \
        .withColumns({"_before": F.coalesce("_before", "_last"), "_after": F.coalesce("_after", "_first")})
    near = F.when(F.col("_before.host") == F.col("host"), F.col("_before.marks")) \
        .when(F.col("_after.host") == F.col("host"), F.col("_after.marks"))
    return sides.select(*order, near.alias("near"))


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Neighbours are compared by 64-bit hashes of their lines, so only these travel between pages. A page that is a whole copy
    of its neighbour keeps its lines. NULL and empty pages have an empty text; repeated rows each have theirs.
    """
    rows = small_batches(pages).select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), url_host(F.col(url)).alias("host"),
                                       url_path(F.col(url)).alias("path"), F.col(page).alias("html"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    parsed = rows.mapInArrow(_parse, f"page_id {id_type}, url string, host string, path string, lines array<string>, main array<boolean>") \
        .withColumn("marks", F.transform("lines", lambda line: F.xxhash64(line)))
    near = nearest_pages(parsed).alias("n")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("host", "path", "page_id")]
    return parsed.alias("p").join(near, same, "left").select("p.page_id", "url", "lines", "main", "marks", "near") \
        .mapInArrow(_settle, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
