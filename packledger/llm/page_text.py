"""Main text of web pages, told from the page frame by markup and by comparing similar pages.

The markup decides first: a marked article is the text, and elements or classes that name a menu,
notice or footer are not. Then pages of one host are sorted by URL path, and each is aligned with the
nearest pages of other content on either side. Lines that the longest common subsequence of two
pages holds are the site's frame and are deleted; inside a marked article, only if most articles
of the site repeat them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packledger.functions.ordering import global_position
from packledger.llm.words import bounded_batches

_SILENT = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "canvas", "select", "button", "textarea"}
_FRAME = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
_FRAME_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|popup|promo|promoted|related|sharing|sidebar|social|sponsor|sponsored|subscribe|widget)(?:$|[\s_-])"
    # "Share" has other senses, as in "share-price" or "market-share".
    r"|(?:^|\s)(?:(?:article|entry|page|post)[_-])?share(?:$|\s|[_-](?:bar|box|buttons?|icons?|links?|list|this|tools?)(?:$|[\s_-]))",
    re.IGNORECASE,
)
#: Names of an ``article`` that holds one reader's comment. Other names, as "comments-open", say something about the page.
_COMMENT_NAME = re.compile(r"(?:^|\s)(?:div-)?comments?(?:$|\s|[_-](?:body|item|\d+)(?:$|\s))", re.IGNORECASE)
#: Opening one of these ends an open paragraph.
_ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
#: What else an opening tag ends when its end tag was left out.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}),
}
_MAIN, _OTHER, _DROPPED = 2, 1, 0
#: Fewer articles than this do not show that a site repeats a line in all of them.
LEAST_ARTICLES = 3
#: Positions scanned together for runs of copies.
BLOCK = 256


class _Blocks(HTMLParser):
    """Text blocks in page order, each with its kind: in an article, outside, or page frame."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # name, kind inside, silent inside
        self.parts: list[str] = []
        self.blocks: list[tuple[str, int]] = []

    def _state(self) -> tuple[int, bool]:
        return self.open[-1][1:] if self.open else (_OTHER, False)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((text, self._state()[0]))
            self.parts = []

    def _end_implied(self, names: set[str], within: set[str]) -> None:
        """Close the outermost open element of ``names`` that only inline elements and those of ``within`` part from here."""
        found = None
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.open[depth][0]
            if tag in names:
                found = depth
            elif tag not in within and tag not in _INLINE:
                break
        if found is not None:
            del self.open[found:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag not in _INLINE:
            self.end_block()
        if tag in _ENDS_PARAGRAPH:
            self._end_implied({"p"}, set())
        if tag in _ENDS:
            self._end_implied(_ENDS[tag], {"p", "div", "address"})
        if tag in _VOID:
            return
        kind, silent = self._state()
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        named = _COMMENT_NAME if tag == "article" else _FRAME_NAME
        if kind == _DROPPED or tag in _FRAME or (tag not in ("html", "body", "main") and named.search(names)):
            kind = _DROPPED
        elif tag in ("article", "main"):
            kind = _MAIN
        self.open.append((tag, kind, silent or tag in _SILENT))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                return
            if tag in _INLINE and self.open[depth][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self._state()[1]:
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[str, int]]:
    """The page's text blocks with their kinds; broken markup closes what it can."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def shared_lines(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which lines of ``one`` lie on a longest common subsequence with ``other``.

    Equal lines at both ends are taken at once; only the middle needs the table, one row of
    bits for each line.
    """
    held = np.zeros(len(one), bool)
    most = min(len(one), len(other))
    head = int(np.argmin(np.append(one[:most] == other[:most], False)))
    held[:head] = True
    one_left, other_left = one[head:], other[head:]
    most = min(len(one_left), len(other_left))
    tail = int(np.argmin(np.append(one_left[::-1][:most] == other_left[::-1][:most], False)))
    held[len(one) - tail :] = True
    a, b = one_left[: len(one_left) - tail], other_left[: len(other_left) - tail]
    kept = np.flatnonzero(np.isin(a, b))
    a, b = a[kept], b[np.isin(b, a)]
    if not len(a):
        return held
    best = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i in range(len(a) - 1, -1, -1):
        reached = np.maximum(best[i + 1, :-1], np.where(b == a[i], best[i + 1, 1:] + 1, 0))
        best[i, :-1] = np.maximum.accumulate(reached[::-1])[::-1]
    i = j = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j] and best[i, j] == best[i + 1, j + 1] + 1:
            held[head + kept[i]] = True
            i, j = i + 1, j + 1
        elif best[i + 1, j] == best[i, j]:
            i += 1
        else:
            j += 1
    return held


def text_lines(html: str | None) -> tuple[list[str], bool]:
    """The lines that the markup leaves to the text, and whether it marks them as an article."""
    blocks = page_blocks(html)
    marked = any(kind == _MAIN for _, kind in blocks)
    return [text for text, kind in blocks if kind == (_MAIN if marked else _OTHER)], marked


def _line_hash(line: str) -> int:
    """48 bits of hash, then the line's length in 16 bits."""
    return ((xxhash.xxh3_64_intdigest(line.encode()) >> 16 << 16) | min(len(line), 0xFFFF)) - (1 << 63)


def alike(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether the lines that two pages share outweigh the rest of either, so that one may be a copy of the other.

    A line weighs the square of its length: a frame is many short lines, an article few long ones.
    """
    one, other = np.unique(one), np.unique(other)
    shared, first, second = (((lines & 0xFFFF).astype(float) ** 2).sum() for lines in (np.intersect1d(one, other), one, other))
    return bool(2 * shared >= min(first, second))


def _hashed(html: Column) -> Column:
    """Hashes of the page's text lines in page order, and whether they are a marked article."""

    @F.arrow_udf("struct<lines:array<bigint>,marked:boolean>")
    def hashes(batch: pa.Array) -> pa.Array:
        found = [text_lines(one.as_py()) for one in batch]
        lines = pa.array([[_line_hash(line) for line in lines] for lines, _ in found], pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([lines, pa.array([marked for _, marked in found], pa.bool_())], ["lines", "marked"])

    return hashes.asNondeterministic()(html)  # so that no filter repeats the parsing


def _compare(own: Column, before: Column, after: Column) -> Column:
    """Places of own lines that a page with other content shares in the same order, and which of the two pages are alike."""

    @F.arrow_udf("struct<frame:array<int>,like_before:boolean,like_after:boolean>")
    def align(owns: pa.Array, befores: pa.Array, afters: pa.Array) -> pa.Array:
        found, like = [], ([], [])
        for one, *others in zip(owns, befores, afters):
            lines = one.values.to_numpy()
            held = np.zeros(len(lines), bool)
            for other, flags in zip(others, like):
                flags.append(other.is_valid and alike(lines, other.values.to_numpy()))
                if other.is_valid and not flags[-1]:
                    held |= shared_lines(lines, other.values.to_numpy())
            found.append(np.flatnonzero(held).astype(np.int32))
        columns = [pa.array(found, pa.list_(pa.int32())), *[pa.array(flags, pa.bool_()) for flags in like]]
        return pa.StructArray.from_arrays(columns, ["frame", "like_before", "like_after"])

    return align(own, before, after)


def _beside(pages: DataFrame, placed: DataFrame, before: Column, after: Column) -> DataFrame:
    """``pages`` compared with the pages of their host at two positions."""
    others = placed.select("host", F.col("position").alias("at"), F.col("lines").alias("other"))
    return (
        pages.withColumn("at", before).join(others, ["host", "at"], "left").withColumnRenamed("other", "before")
        .withColumn("at", after).join(others, ["host", "at"], "left").withColumnRenamed("other", "after")
        .select("id", "page", "host", "position", "marked", "lines", _compare(F.col("lines"), F.col("before"), F.col("after")).alias("found"))
        .select("id", "page", "host", "position", "marked", "lines", "found.*")
    )


def _run_ends(copies: DataFrame) -> DataFrame:
    """``copies`` with the ``first`` and ``last`` position of their run of pages each like the next.

    Positions are scanned in blocks, and each block takes over what the blocks around it know.
    """
    marks = copies.withColumn("block", F.expr(f"position div {BLOCK}")).withColumn("start", F.expr("if(like_before, null, position)")).withColumn("end", F.expr("if(like_after, null, position)"))
    blocks = marks.groupBy("block").agg(F.max("start").alias("start"), F.min("end").alias("end"))
    across, inside = Window.orderBy("block"), Window.partitionBy("block").orderBy("position")
    around = blocks.select(
        "block", F.max("start").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.min("end").over(across.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
    )
    return marks.select(
        "*", F.max("start").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("near_start"),
        F.min("end").over(inside.rowsBetween(0, Window.unboundedFollowing)).alias("near_end"),
    ).join(around, "block").select(*copies.columns, F.coalesce("near_start", "earlier").alias("first"), F.coalesce("near_end", "later").alias("last"))


def _page(url: str, html: str) -> Column:
    return F.xxhash64(F.col(url), F.col(html)).alias("page")


def frame_lines(spark: SparkSession, pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id``, ``page`` (hash of address and markup) and ``frame``: places of the text lines that belong to the site.

    Each page is compared with the nearest pages before and after it, in the order of host, path
    and key, that are no copies of it; a run of pages each like the next is passed over as one. In
    a marked article only lines go that most articles of the host share in this way. Only hashes
    of the lines travel. Pages without a URL have no neighbour.
    """
    bounded_batches(spark, 200)
    address = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    lines = (
        pages.select(
            F.col(key).alias("id"), _page(url, html), F.lower(F.regexp_extract(F.col(url), address, 1)).alias("host"),
            F.regexp_extract(F.col(url), address, 2).alias("path"), F.col(html).alias("html"),
        )
        .where("id IS NOT NULL AND host != ''").select("id", "page", "host", "path", _hashed(F.col("html")).alias("found"))
        .where("size(found.lines) > 0").select("id", "page", "host", "path", "found.*")
    )
    placed = global_position(lines, [F.col("host"), F.col("path"), F.col("id"), F.col("page")])
    near = _beside(placed, placed, F.col("position") - 1, F.col("position") + 1).checkpoint()
    copies = _run_ends(near.where("like_before OR like_after"))
    far = _beside(copies, placed, F.col("first") - 1, F.col("last") + 1)
    compared = near.where("NOT (like_before OR like_after)").unionByName(far).select(
        "id", "page", "host", "marked", "frame", F.transform("frame", lambda place: F.get("lines", place)).alias("shared")
    ).checkpoint()
    articles = compared.where("marked")
    habits = (
        articles.select("host", F.explode(F.array_distinct("shared")).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
        .join(articles.groupBy("host").agg(F.count(F.lit(1)).alias("articles")), "host")
        .where((F.col("n") >= LEAST_ARTICLES) & (2 * F.col("n") > F.col("articles"))).groupBy("host").agg(F.collect_set("line").alias("habits"))
        .checkpoint()  # so that the join below can split a large host
    )
    habitual = F.filter("frame", lambda place, at: F.array_contains("habits", F.get("shared", at)))
    return compared.join(habits, "host", "left").select(
        "id", "page", F.when(~F.col("marked"), F.col("frame")).when(F.col("habits").isNotNull(), habitual).alias("frame")
    )


def extract_text(spark: SparkSession, pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Key, url and ``text`` of every page: the article's blocks in page order, one a line.

    White space inside a block becomes one blank. If the page marks an article, only its blocks
    count, otherwise all that their markup does not assign to the frame; those that the comparison
    assigns to the frame go. A null page gives an empty text. Whole copies of a row share one comparison.
    """
    frames = frame_lines(spark, pages, key, url, html).dropDuplicates(["id", "page"])

    @F.arrow_udf("string")
    def text(bodies: pa.Array, frame: pa.Array) -> pa.Array:
        found = []
        for body, places in zip(bodies, frame):
            lines, shared = text_lines(body.as_py())[0], set(places.as_py() or ())
            found.append("\n".join(line for place, line in enumerate(lines) if place not in shared))
        return pa.array(found, pa.string())

    return (
        pages.select(F.col(key).alias("id"), _page(url, html), F.col(url).alias("url"), F.col(html).alias("html")).join(frames, ["id", "page"], "left")
        .select(F.col("id").alias(key), F.col("url").alias(url), text("html", "frame").alias("text"))
    )
