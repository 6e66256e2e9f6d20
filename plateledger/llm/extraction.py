"""Main text of web pages, by a style tree of each site.

The pages of a host are merged into one tree of element paths. How much the
contents and the layout under a path vary between the site's pages gives the
path's importance: what nearly every page repeats is boilerplate. Branches of low
importance are cut from each page, as are elements whose name or class says that
they are menus, adverts, forms and the like, unless they hold the article or most
of the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TAG = re.compile(r"""<!--.*?-->|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>""", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements, and words in class names, that are not article text.
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
               "cookies", "disclaimer", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
               "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
# A class name such as no-sidebar or has-comments describes what is around, not the element itself.
ABOUT_OTHERS = {"no", "has", "with", "without"}
READERS = {"comment", "comments"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CLOSED_BY_BLOCK = {"p"}


def aside_words(names: str) -> set[str]:
    """The words in class names that say that an element is not article text."""
    found = set()
    for name in names.split():
        words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
        for before, word in zip(["", *words], words):
            if word.lower() in ASIDE_NAMES and before.lower() not in ABOUT_OTHERS:
                found.add(word.lower())
    return found


def blocks(html: str) -> list[tuple[str, bool, bool, str]]:
    """Text blocks in page order: element path, inside an article, inside an aside, text.

    White space is collapsed and character references are decoded. Elements that are
    never closed end with their parent.
    """
    stack: list[tuple[str, str, bool, int]] = [("", "", False, 0)]
    found, parts, at = [], [], 0
    # Asides and articles: the one around each, whether it is an aside, an article, and its length of text.
    around, aside, article, size, readers = [0], [False], [False], [0], [False]

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, inside, part = next(x for x in reversed(stack) if x[0] not in INLINE)
            found.append((path, inside, part, text))
            size[part] += len(text)

    while m := TAG.search(html, at):
        parts.append(html[at : m.start()])
        at, name = m.end(), (m[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        if m[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if name in VOID or m[3].endswith("/"):
            continue
        if name not in INLINE:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in CLOSED_BY_BLOCK:
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE:
                    break
        labels = [x.lower() for g in NAMED.findall(m[3]) for x in re.split(r"[^a-zA-Z]+", "".join(g)) if x]
        names = aside_words(" ".join("".join(g) for g in NAMED.findall(m[3]))) if name != "body" else set()
        _, path, inside, part = stack[-1]
        main = name in ("article", "main")
        apart = name in ASIDE_TAGS or name == "header" and not inside or bool(names)
        if main or apart:
            around.append(part)
            aside.append(apart)
            article.append(main)
            size.append(0)
            readers.append(not READERS.isdisjoint(names))
            part = len(around) - 1
        own = "" if name in INLINE else f"/{name}" + "".join(f".{x}" for x in sorted(set(labels)))
        stack.append((name, path + own, inside or main, part))
    parts.append(html[at:])
    end_block()
    cut = cut_parts(around, aside, article, size, readers)
    return [(path, inside, cut[part], text) for path, inside, part, text in found]


def cut_parts(around: list[int], aside: list[bool], article: list[bool], size: list[int], readers: list[bool]) -> list[bool]:
    """Which parts of a page are in an aside; part 0 is the page, and outer parts come first.

    What holds most of the page's text is no aside. Neither is what holds the longest
    article, if that is longer than all text outside of asides: teasers can be article
    elements too. Reader comments stay asides however long they are.
    """
    # Comments do not count in what decides about the rest of the page.
    comments = readers.copy()
    for i in range(1, len(size)):
        comments[i] |= comments[around[i]]
    size = [0 if x else n for n, x in zip(size, comments)]
    whole, apart = size.copy(), aside.copy()
    for i in range(len(size) - 1, 0, -1):
        whole[around[i]] += whole[i]
    for i in range(1, len(size)):
        apart[i] |= apart[around[i]]
    kept = {i for i in range(1, len(size)) if 2 * whole[i] > whole[0]}
    longest = max((i for i in range(len(size)) if article[i]), key=whole.__getitem__, default=0)
    if whole[longest] > sum(n for n, x in zip(size, apart) if not x):
        while longest:
            kept.add(longest)
            longest = around[longest]
    cut = [False] * len(size)
    for i in range(1, len(size)):
        cut[i] = cut[around[i]] or readers[i] or aside[i] and i not in kept
    return cut


def style_nodes(html: str) -> list[tuple[int, str, int, int]]:
    """``(page, path, content, layout)``: hashes of the main text and of what each path holds, and its number of blocks."""
    parsed = blocks(html)
    page = xxhash.xxh3_64_intdigest(chosen_text(parsed, ())) >> 1
    found: dict[str, list[str]] = {}
    for path, _, _, text in parsed:
        found.setdefault(path, []).append(text)
    return [(page, p, xxhash.xxh3_64_intdigest("\n".join(t)) >> 1, len(t)) for p, t in found.items()]


def main_text(html: str | None, dull: list[str] | None = None) -> str:
    """Article text of a page without the branches in ``dull``; pages without an article element use all other text."""
    return chosen_text(blocks(html or ""), tuple(f"{p}/" for p in dull or ()))


def chosen_text(parsed: list[tuple[str, bool, bool, str]], cut: tuple[str, ...]) -> str:
    # Within an article only elements with a class or id of their own are cut as dull, and no headings.
    own = tuple(p for p in cut if "." in (last := p[:-1].rpartition("/")[2]) and last.partition(".")[0] not in HEADINGS)
    left = [b for b in parsed if not b[2] and not f"{b[0]}/".startswith(own if b[1] else cut)]
    inside = [b for b in left if b[1]]
    return " ".join(text for _, _, _, text in inside or left)


def dull_branches(pages: DataFrame, least_pages: int = 5, least: float = 0.3) -> DataFrame:
    """``(host, dull)``: the paths of each site whose importance is below ``least``.

    A path's importance is the larger entropy of its contents and of its layout over
    the site's pages, as a part of the highest possible. Pages with the same main text
    count once, so copies of an article do not make it dull. Paths on fewer than
    ``least_pages`` pages are never dull.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, *node) for h, t in zip(*(c.to_pylist() for c in batch.columns)) for node in style_nodes(t)]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], names=["host", "page", "path", "content", "layout"])

    rows = pages.where("host IS NOT NULL AND html IS NOT NULL").select("host", "html")
    nodes = rows.mapInArrow(run, "host string, page long, path string, content long, layout long")
    nodes = nodes.groupBy("host", "page", "path").agg(F.min("content").alias("content"), F.min("layout").alias("layout"))
    seen = nodes.select("host", "path", F.explode(F.array(
        F.struct(F.lit("content").alias("kind"), F.col("content").alias("value")),
        F.struct(F.lit("layout").alias("kind"), F.col("layout").alias("value")))).alias("x"))
    counts = seen.groupBy("host", "path", "x.kind", "x.value").agg(F.count("*").alias("n"))
    entropy = 1 - F.sum(F.col("n") * F.log("n")) / (F.sum("n") * F.log(F.sum("n")))
    importance = counts.groupBy("host", "path", "kind").agg(F.sum("n").alias("pages"), entropy.alias("entropy")).where(
        F.col("pages") >= least_pages).groupBy("host", "path").agg(F.max("entropy").alias("importance"))
    return importance.where(F.col("importance") < least).groupBy("host").agg(F.sort_array(F.collect_set("path")).alias("dull"))


def extract_text(pages: DataFrame, parts: int = 64) -> DataFrame:
    """All columns of ``pages(url, html, ...)`` but html, with the page's main text as ``main_text``.

    The host is read from the url; pages without one are judged by their own elements
    only. A null or empty page has an empty text. A column named main_text is replaced.
    The pages of a host are dealt over ``parts`` groups, so a large host is not one task.
    """
    hosted = pages.drop("main_text").withColumn("_host", F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)))
    sites = dull_branches(hosted.select(F.expr("nullif(_host, '')").alias("host"), "html"))
    sites = sites.select(F.col("host").alias("_host"), F.col("dull").alias("_dull"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    names = [c for c, kind in hosted.dtypes if c != "html" and "map<" not in kind and "variant" not in kind]
    dealt = hosted.withColumn("_part", F.pmod(F.xxhash64(*names), F.lit(parts)).cast("int"))
    joined = dealt.join(sites, ["_host", "_part"], "left").drop("_host", "_part")
    kept = [c for c in joined.columns if c not in ("html", "_dull")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), d.as_py()) for h, d in zip(batch.column("html"), batch.column("_dull"))]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "main_text"])

    fields = [joined.schema[c] for c in kept]
    return joined.mapInArrow(run, StructType([*fields, *StructType.fromDDL("main_text string").fields]))


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    found = extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
