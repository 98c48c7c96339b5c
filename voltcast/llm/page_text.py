"""Main text of web pages.

A page becomes a stream of blocks: runs of text between block-level tags. Markup often tells
what a block is: part of the article, or of a menu, footer, advert or form. What it leaves open
is told by comparing the pages of a host. All their text outside articles is put into one
suffix array. Long strings of words that recur on distinct pages are boilerplate; blocks that
they cover go, and unique blocks stay.

A large host has several arrays, so that each fits into a task. Strings that are in more than one of
them recur as well, so how a host's pages are dealt doesn't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.suffix_arrays import common_prefixes, suffix_array
from voltcast.llm.tables import ascii_lower, read_text_table
from voltcast.session import cut_lineage

# Fewest words of a string that counts as long.
LONG = 5
# A block goes if long repeated strings cover this share of its words.
COVERED = 0.5
# Words in one suffix array, some 50 MB of text and numbers.
ARRAY_WORDS = 1_000_000
# Pages whose recurring blocks are sent to every task; more are joined.
MAX_BROADCAST_PAGES = 100_000

ARTICLE, OPEN, ASIDE = 0, 1, 2

_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+"""
_MARKUP = re.compile(rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)"""
                     r"""|[!?/][^>]*+(?:>|\Z))""", re.DOTALL)
_NAMED = re.compile(r"""\b(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++))""", re.IGNORECASE)

# Elements whose content is not markup; it ends with their own end tag.
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp script
                       small span strike strong style sub sup time tt u var wbr""".split())
# Elements that hold no main text, wherever they stand.
_ASIDE = frozenset("""aside button datalist dialog footer form head menu nav noscript object select svg
                      template""".split())
_ROLES = {"main": ARTICLE, "article": ARTICLE} | dict.fromkeys(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split(), ASIDE)
# First or last part of a class or id that marks something beside the article.
_ASIDE_NAMES = frozenset("""ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments
                            consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter
                            notice notices popup promo related share sharing sidebar social sponsor sponsored
                            subscribe""".split())
_STATES = frozenset("has hide is no show with without".split())
# An element on the left ends an open one on the right, unless that lies outside the third.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
         "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


def _is_aside(name: str) -> bool:
    parts = re.split(r"[^a-z]+", name.lower())
    return parts[0] not in _STATES and (parts[0] in _ASIDE_NAMES or parts[-1] in _ASIDE_NAMES)


def _kind(tag: str, attributes: str, outer: int) -> int:
    """What an element holds, given what the element around it holds."""
    if outer == ASIDE or tag in _ASIDE or tag == "header" and outer != ARTICLE:
        return ASIDE
    kind = ARTICLE if tag in ("article", "main") else outer
    if "=" in attributes and tag not in ("html", "body"):
        for name, *values in _NAMED.findall(attributes):
            value = "".join(values)
            if name.lower() == "role":
                kind = _ROLES.get(value.lower(), kind)
            elif any(map(_is_aside, value.split())) and (
                    tag not in ("article", "main") or "comment" in value.lower()):
                return ASIDE
    return kind


def page_blocks(html: str) -> list[tuple[str, int]]:
    """Text and kind of each block of a page, white space as single spaces; broken markup is read on."""
    blocks: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []
    kind, at = OPEN, 0

    def close_block():
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, kind))
        parts.clear()

    def unwind(names: Iterable[str], within: Iterable[str]):
        nonlocal kind
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names:
                del stack[i:]
                outer = stack[-1][1] if stack else OPEN
                if outer != kind:
                    close_block()
                    kind = outer
                return
            if stack[i][0] in within:
                return

    while found := _MARKUP.search(html, at):
        if found.start() > at:
            text = html[at:found.start()]
            parts.append(unescape(text) if "&" in text else text)
        at = found.end()
        ends, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
            continue
        inline = tag in _INLINE
        if not inline:
            close_block()
        if ends:
            unwind((tag,), ())
            continue
        if tag in _VOID:
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
            if end:
                at = html.find(">", at) + 1 or len(html)
            continue
        if tag in _ENDS:
            unwind(*_ENDS[tag])
        elif not inline:
            unwind(("p",), ("div", "section", "article", "td", "li", "button"))
        inner = _kind(tag, attributes, kind)
        if inner != kind:
            close_block()
            kind = inner
        stack.append((tag, kind))
    text = html[at:]
    parts.append(unescape(text) if "&" in text else text)
    close_block()
    return blocks


def recurring_blocks(streams: list[list[str]], long: int = LONG, elsewhere: Iterable[str] = ()) -> list[list[int]]:
    """Numbers of the blocks in each page's stream that strings shared with another page cover.

    A string recurs if at least ``long`` words of it are also on another page. ``elsewhere`` holds
    strings of ``long`` words that are on pages outside ``streams``.
    """
    words = [[w for block in blocks for w in block.split(" ")] for blocks in streams]
    lengths = np.array([len(own) + 1 for own in words])
    codes: dict[str, int] = {}
    # 0 ends the whole, 1 ends a page.
    s = np.array([c for own in words for c in (*(codes.setdefault(w, len(codes) + 2) for w in own), 1)] + [0])
    page = np.r_[np.repeat(np.arange(len(words)), lengths), -1]
    end = np.r_[np.repeat(np.cumsum(lengths), lengths), 0]
    order = suffix_array(s)
    group = np.cumsum(common_prefixes(s, order)[order] < long)
    starts = np.flatnonzero(np.r_[True, np.diff(group) > 0])
    owner = page[order]
    shared = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
    if elsewhere := frozenset(elsewhere):
        every = [w for own in words for w in (*own, "\n")]
        for nth in np.flatnonzero(~shared):
            first = order[starts[nth]]
            shared[nth] = " ".join(every[first:first + long]) in elsewhere
    at = order[np.repeat(shared, np.diff(np.r_[starts, len(order)]))]
    at = at[at + long < end[at]]
    change = np.zeros(len(s) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + long, -1)
    covered = np.r_[0, np.cumsum(np.cumsum(change) > 0)]
    out, first = [], 0
    for blocks in streams:
        gone = []
        for nth, block in enumerate(blocks):
            size = block.count(" ") + 1
            if covered[first + size] - covered[first] >= COVERED * size:
                gone.append(nth)
            first += size
        first += 1
        out.append(gone)
    return out


def _streams(batches):
    """The text outside articles of each page, and whether the page has an article."""
    for batch in batches:
        pages = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page"), batch.column("host"),
             pa.array(["\n".join(text for text, kind in blocks if kind != ARTICLE) for blocks in pages], pa.string()),
             pa.array([all(kind != ARTICLE for _, kind in blocks) for blocks in pages], pa.bool_())],
            ["page", "host", "stream", "open"])


def _recurring(group: pd.DataFrame, elsewhere: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("stream")
    gone = recurring_blocks([stream.split("\n") for stream in group["stream"]], LONG, elsewhere["string"])
    return pd.DataFrame({"own": group["own"], "gone": gone})[group["open"]]


def _in_several_arrays(streams: DataFrame) -> DataFrame:
    """``_host``, ``_array`` and ``string`` of each string of ``LONG`` words that several arrays of a host hold."""
    words = F.split(F.translate("stream", "\n", " "), " ")
    strings = F.transform(F.sequence(F.lit(1), F.size("_words") - LONG + 1),
                          lambda i: F.array_join(F.slice("_words", i, LONG), " "))
    return (streams.where("arrays > 1").select("host", "array", words.alias("_words")).where(F.size("_words") >= LONG)
            .select("host", "array", F.explode(F.array_distinct(strings)).alias("string"))
            .groupBy("host", "string").agg(F.collect_set("array").alias("_arrays")).where(F.size("_arrays") > 1)
            .select(F.col("host").alias("_host"), F.explode("_arrays").alias("_array"), "string"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text",
                 array_words: int = ARRAY_WORDS) -> DataFrame:
    """Add the main text of every page as ``into``; other columns stay, one of that name is replaced.

    A page with an article element gives its article. In any other page the text outside menus, forms
    and the like is kept unless it recurs on other pages of the host; pages that are equal
    throughout count as one. Character references are decoded, white space in a block becomes one
    space, and blocks are joined by a space. A null page, or one without text, gives an empty
    text. Pages without a host are compared with each other. Repeated rows get the same text.
    ``array_words`` bounds the words that a task compares at once; it doesn't change the texts.
    """
    pages = pages.drop(into) if into not in (url, html) else pages
    page = F.concat_ws("-", F.xxhash64(url, html), F.xxhash64(F.lit(1), html, url))
    host = ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))
    streams = pages.select(page.alias("page"), host.alias("host"), F.col(html).alias("html")).mapInArrow(
        _streams, "page string, host string, stream string, open boolean")
    own = F.concat_ws("-", F.xxhash64("host", "stream"), F.xxhash64(F.lit(1), "stream", "host"))
    distinct = cut_lineage(streams.where("stream <> ''").groupBy("host", "stream").agg(
        F.max("open").alias("open"), F.collect_set(F.when(F.col("open"), F.col("page"))).alias("pages"))
        .withColumn("own", own))
    words = F.length("stream") - F.length(F.translate("stream", " \n", "")) + 2
    arrays = distinct.groupBy("host").agg(F.ceil(F.sum(words) / array_words).alias("arrays"), F.max("open").alias("any"))
    dealt = (distinct.select("host", "stream", "open", "own").join(arrays.where("any"), "host")
             .withColumn("array", F.pmod(F.xxhash64("stream"), "arrays")))
    gone = (dealt.groupBy("host", "array").cogroup(_in_several_arrays(dealt).groupBy("_host", "_array"))
            .applyInPandas(_recurring, "own string, gone array<int>"))
    gone = cut_lineage(distinct.where("open").select("own", F.explode("pages").alias("_page")).join(gone, "own")
                       .where(F.size("gone") > 0).select("_page", F.col("gone").alias("_gone")))
    if gone.count() <= MAX_BROADCAST_PAGES:
        gone = F.broadcast(gone)

    @F.arrow_udf("string")
    def main_text(html: pa.Array, gone: pa.Array) -> pa.Array:
        texts = []
        for source, recurring in zip(html.to_pylist(), gone.to_pylist()):
            blocks = page_blocks(source or "")
            kept = [text for text, kind in blocks if kind == ARTICLE]
            if not kept:
                recurring = set(recurring or ())
                kept = [text for nth, (text, kind) in enumerate(blocks) if kind == OPEN and nth not in recurring]
            texts.append(" ".join(kept))
        return pa.array(texts, pa.string())

    return (pages.withColumn("_page", page).join(gone, "_page", "left")
            .withColumn(into, main_text(html, "_gone")).drop("_page", "_gone"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_text_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
