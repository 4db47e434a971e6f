"""Main text of web pages by a site style tree.

The pages of a host are merged into one style tree: a node stands for all
elements with the same path of tags, classes and ids. For each node, the
entropy of its presentation (the sequence of elements in it) and of its
content over the host's pages gives its importance. A node that looks and
reads alike everywhere has little: it is a part of the site, not of the page,
and its text is removed. Pages with the same body count once, or an article
with many copies on a host would look like a part of the site.

Entropy can't judge a host with few pages, nor a menu or an advert that reads
differently on every page. For those, elements speak by their names: tags such
as ``nav`` and classes such as ``sidebar`` are never text, and if a page marks
its article or main part, text is taken from there alone, unless that part is
small beside the rest, as teasers are.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.markup import TAG, read_attributes
from shelfwatch.llm.corpus import TEXTS_PER_STEP, read_corpus
from shelfwatch.sources.store import materialize

#: Pages of a host that a node must occur on before its importance counts, and the least importance of text.
MIN_PAGES, MIN_IMPORTANCE = 8, 0.2
#: Share of content in a node's importance; the rest is presentation.
CONTENT_SHARE = 0.9

#: A marked main part counts if it has at least this share of what the rest has.
LEAST_MAIN = 0.25

_RAW = {tag: re.compile(f"</{tag}\\s*>", re.I) for tag in ("title", "textarea", "noscript", "iframe", "noframes", "xmp")}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
#: An end tag or an implied end inside one of these doesn't close what is outside.
_BOUNDARY = {"article", "aside", "body", "div", "footer", "form", "header", "main", "nav", "section", "table", "td", "ul", "ol", "blockquote", "figure"}
_NOT_TEXT = {"aside", "button", "datalist", "dialog", "footer", "form", "head", "menu", "nav", "object", "select", "svg", "canvas", "audio", "video"}
_NOT_TEXT_NAMES = set((
    "ad ads adv advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments commentlist consent "
    "cookie cookies copyright disclaimer disqus footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice "
    "notices notification pager pagination popup promo promoted promotion recommended related replies reply respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription toolbar topbar widget widgets complementary contentinfo"
).split())
_HEADER_NAMES = {"header", "siteheader"}


@dataclass
class Page:
    """A page's text blocks and its part of the host's style tree."""

    #: (node, inside the marked main part, text)
    blocks: list[tuple[int, bool, str]] = field(default_factory=list)
    #: node -> the tags that it holds, in order, repeats in a row once
    children: dict[int, list[str]] = field(default_factory=dict)


def _is_noise(tag: str, names: dict[str, str], in_main: bool) -> bool:
    if tag in _NOT_TEXT or "hidden" in names or names.get("aria-hidden") == "true" or "display:none" in names.get("style", "").replace(" ", ""):
        return True
    words = f"{names.get('class', '')} {names.get('id', '')} {names.get('role', '')}".split()
    if tag not in ("article", "main", "body", "html"):
        words = [part for word in words for part in re.split(r"[-_]+", word)]
    if not in_main and (tag == "header" or not _HEADER_NAMES.isdisjoint(words)):
        return True
    return not _NOT_TEXT_NAMES.isdisjoint(words)


def parse_page(html: str) -> Page:
    """Cut a page into blocks of text, without the elements that their names exclude."""
    page = Page()
    # Open elements: tag, node, whether it is noise, whether it is in the main part.
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    # Where in it each tag, and any boundary, stands.
    places: defaultdict[str, list[int]] = defaultdict(list)
    boundaries: list[int] = [0]
    text: list[str] = []

    def end_block() -> None:
        if text:
            joined = "".join(text)
            block = " ".join((unescape(joined) if "&" in joined else joined).split())
            if block:
                page.blocks.append((stack[-1][1], stack[-1][3], block))
            text.clear()

    def close(tag: str) -> None:
        """Close the nearest open element of this tag, with all inside it."""
        if not places[tag] or tag not in _BOUNDARY and places[tag][-1] < boundaries[-1]:
            return
        depth = places[tag][-1]
        while len(stack) > depth:
            places[stack.pop()[0]].pop()
        while boundaries[-1] >= depth:
            boundaries.pop()

    at, end = 0, len(html)
    while at < end:
        found = TAG.search(html, at)
        start = found.start() if found else end
        if start > at and not stack[-1][2]:
            text.append(html[at:start])
        if not found:
            break
        at, kind = found.end(), found.lastindex
        if kind is None:
            continue
        if kind == 3:  # a script, style or template
            end_block()
            continue
        tag = found[kind if kind == 6 else 4].lower()
        if tag == "br":
            text.append(" ")
            continue
        if tag not in _INLINE:
            end_block()
        if kind == 6:
            close(tag)
            continue
        if tag in _RAW:
            closing = _RAW[tag].search(html, at)
            at = closing.end() if closing else end
            continue
        if tag == "p" or tag in _BOUNDARY:
            close("p")
        elif tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
            close(tag)
        _, node, noise, in_main = stack[-1]
        if noise and tag not in ("article", "main") and tag in _VOID:
            continue
        if tag not in _INLINE:
            seen = page.children.setdefault(node, [])
            if not seen or seen[-1] != tag:
                seen.append(tag)
        if tag in _VOID:
            continue
        names = {name: value.lower() for name, value in read_attributes(found[5]).items()} if found[5] else {}
        if not noise:
            noise = _is_noise(tag, names, in_main)
            in_main = in_main or not noise and (tag in ("article", "main") or names.get("role") == "main")
        if noise and tag in _INLINE:
            end_block()
        if tag in _BOUNDARY or names.get("class") or names.get("id"):
            node = xxhash.xxh64_intdigest(f"{node} {tag} {names.get('class', '')} {re.sub('[0-9]+', '', names.get('id', ''))}") >> 1
        places[tag].append(len(stack))
        if tag in _BOUNDARY:
            boundaries.append(len(stack))
        stack.append((tag, node, noise, in_main))
    end_block()
    return page


def body_blocks(page: Page) -> list[tuple[int, bool, str]]:
    """The blocks of the page's main part if it marks one that isn't small beside the rest, else the rest."""
    parts: dict[bool, list[tuple[int, bool, str]]] = {True: [], False: []}
    for block in page.blocks:
        parts[block[1]].append(block)
    main, rest = (sum(len(text) for _, _, text in parts[marked]) for marked in (True, False))
    return parts[main > 0 and main >= LEAST_MAIN * rest]


def main_text(page: Page, unimportant: set[int]) -> str:
    """The page's text: of its main part if it marks one, else of all its
    blocks, without unimportant nodes. What makes up most of the text stays in
    any case, so pages that are copies of each other keep theirs."""
    blocks = body_blocks(page)
    total = sum(len(text) for _, _, text in blocks)
    sizes: Counter = Counter()
    for node, _, text in blocks:
        sizes[node] += len(text)
    return " ".join(text for node, _, text in blocks if node not in unimportant or 2 * sizes[node] > total)


def host(url: Column) -> Column:
    """The host of a URL in lower case, empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """(host, nodes): the nodes of each host's style tree whose text belongs to
    the site, from a frame of host and html. Pages leave the scan as hashes of
    their nodes, one row for each distinct body."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies: dict[tuple[str, bytes], list[tuple[int, int, int]]] = {}
            for name, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = parse_page(html)
                content: dict[int, list[str]] = {}
                for node, _, text in page.blocks:
                    content.setdefault(node, []).append(text)
                nodes = sorted((node, xxhash.xxh64_intdigest("\n".join(texts)) >> 1, xxhash.xxh64_intdigest(" ".join(page.children.get(node, []))) >> 1)
                               for node, texts in content.items())
                if nodes:
                    key = name, xxhash.xxh3_128_digest("\n".join(text for _, _, text in body_blocks(page)))
                    bodies[key] = min(nodes, bodies.get(key, nodes))
            if bodies:
                name, body = zip(*bodies)
                yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(body, pa.binary()), pa.array(bodies.values(), hashes)], ["host", "body", "nodes"])

    hashes = pa.list_(pa.struct([(name, pa.int64()) for name in ("node", "content", "presentation")]))
    distinct = (pages.mapInArrow(run, "host string, body binary, nodes array<struct<node: long, content: long, presentation: long>>")
                .groupBy("host", "body").agg(F.min("nodes").alias("nodes")).select("host", F.inline("nodes")))
    variants = (distinct.select("host", "node", F.stack(F.lit(2), F.lit("content"), "content", F.lit("presentation"), "presentation").alias("kind", "variant"))
                .groupBy("host", "node", "kind", "variant").agg(F.count("*").alias("n")))
    # The entropy of variants over m pages, to base m: 0 if all are alike, 1 if all differ.
    m = F.sum("n")
    entropy = (F.log(m) - F.sum(F.col("n") * F.log("n")) / m) / F.log(m)
    kinds = variants.groupBy("host", "node", "kind").agg(m.alias("m"), entropy.alias("entropy")).where(F.col("m") >= MIN_PAGES)
    share = F.when(F.col("kind") == "content", CONTENT_SHARE).otherwise(1 - CONTENT_SHARE)
    nodes = kinds.groupBy("host", "node").agg(F.sum(F.col("entropy") * share).alias("importance"))
    return nodes.where(F.col("importance") < MIN_IMPORTANCE).groupBy("host").agg(F.collect_list("node").alias("nodes"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for every page; text is empty if there is none.

    Null html is empty; pages without a host form a tree of their own. Rows with
    equal or null ids are extracted each for itself."""
    source = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].cast("string").alias("url"), host(pages[url_col]).alias("host"),
                          F.coalesce(pages[html_col].cast("string"), F.lit("")).alias("html"))
    # A written table: Spark knows its size and broadcasts it only if it is small.
    site_nodes = materialize(unimportant_nodes(source.select("host", "html")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_STEP):
                part = batch.slice(at, TEXTS_PER_STEP)
                texts = [main_text(parse_page(html), set(nodes or ())) for html, nodes in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    return source.join(site_nodes, "host", "left").select("id", "url", "html", "nodes").mapInArrow(run, "id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    found = extract_text(read_corpus(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
