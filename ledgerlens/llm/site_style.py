"""Main-text extraction with site style trees.

The pages of a host are merged into one tree: elements that have the same path of tags,
classes and ids are one node. A node whose content and layout hardly differ between pages
belongs to the site, not to the page; the entropy of what pages have there, its importance, is
low, and the branch is removed from every page. Near copies of a page count as one page, and what lies inside an article or
main element is never judged this way. Elements that say what they are (navigation, footers, adverts, forms,
comments and so on) are removed everywhere, also on hosts with too few pages to judge.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.near_dup import components, shingle_set, signature
from ledgerlens.llm.shared import stage

#: Importance (0 to 1) below which a branch is removed, the weight of content against
#: layout in it, and the pages of a host that a judgement needs.
MIN_IMPORTANCE, CONTENT_WEIGHT, MIN_PAGES = 0.5, 0.9, 8
#: Pages of the samples whose entropy is the importance.
SAMPLE = 8
#: Template branches of up to this many (16 bytes each) are broadcast to the pages.
BROADCAST_BRANCHES = 1_000_000

#: Words in a shingle of a page's text. Pages are near copies if one of their signatures' bands of four
#: symbols agrees: almost surely so when they share four fifths of their text.
SHINGLE = 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
#: Elements that hold main text by their meaning.
MAIN = frozenset(("article", "main"))
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup td th time tt u var wbr".split())
#: Elements that never hold main text. A header inside the article holds its headline.
OUTSIDE = RAW | frozenset("head nav footer aside form button select svg canvas object dialog menu".split())
#: Names that a class, id or role gives to such a part, and to lists whose entries may be articles of their own.
COMMENTS = r"comments?|disqus|respond|replies"
LISTS = r"related|recommended|" + COMMENTS
NAMES = (r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|"
         r"cookies?|consent|notices?|alert|popup|modal|dialog|newsletter|subscribe|subscription|share|sharing|social|widget|"
         r"complementary|contentinfo|search|login|signup|pagination|pager|toolbar|" + LISTS)
#: A name counts as a whole, or with words that tell its place or form: site-footer and nav-list, but not has-sidebar.
WHOLE = (r"(?<!\S)(?:(?:site|page|main|global|top|bottom|primary|secondary|header|mobile|post|user|{0})[_-])*(?:{0})"
         r"(?:[_-](?:lists?|links?|items?|posts?|bar|box|buttons?|area|section|container|wrapper|inner|slot|unit|form|\d+|{0}))*(?!\S)")
PART, LIST, COMMENT = (re.compile(WHOLE.format(x), re.I) for x in (NAMES, LISTS, COMMENTS))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMED = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*>""", re.S)
MAIN_TAG = re.compile(r"<(?:article|main)\b", re.I)
#: An open element of the first set ends where one of the second begins.
ENDS = [({"p"}, None), ({"li"}, {"li"}), ({"dt", "dd"}, {"dt", "dd"}), ({"tr"}, {"tr"}), ({"td", "th"}, {"td", "th", "tr"}),
        ({"option"}, {"option"})]
PRIME = (1 << 61) - 1


def read_page(html: str, removed: frozenset[int] = frozenset()) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Text blocks of a page outside removed branches, and its (node, content, layout) features.

    Nodes that hold an article or main element, or lie in one, have no features and are in no removed
    branch. Nor is an element removed for its name if it holds one, except lists behind the first article.
    """
    blocks: list[str] = []
    sums, nodes = [0], []
    text: list[str] = []
    # Open elements: tag, node, whether inside a removed branch, first block, layout so far, whether in main text,
    # whether it holds main text, and the state to go back to if it must and doesn't.
    stack: list[list] = [["", 0, False, 0, 0, False, False, None]]
    last_main = max((x.start() for x in MAIN_TAG.finditer(html)), default=-1)
    article_seen = False

    def flush() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            blocks.append(block)
            sums.append((sums[-1] * 1_000_003 + xxhash.xxh3_64_intdigest(block)) % PRIME)

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1][0] not in INLINE:
                flush()
            tag, node, gone, first, layout, inside, holds, before = stack.pop()
            if before and not holds:
                del blocks[first:], sums[first + 1:], nodes[before[0]:]
                text[:] = before[1]
            elif not gone and not inside and not holds and tag not in INLINE and len(blocks) > first:
                content = (sums[-1] - sums[first] * pow(1_000_003, len(blocks) - first, PRIME)) % PRIME
                nodes.append((node, content, layout))

    at = 0
    while at < len(html):
        found = TOKEN.search(html, at)
        if not stack[-1][2]:
            text.append(html[at:found.start() if found else len(html)])
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                close(depth)
            continue
        if tag not in INLINE:
            for open_, starts in ENDS:
                if starts is None or tag in starts:
                    depth = next((k for k in range(len(stack) - 1, max(0, len(stack) - 12), -1)
                                  if stack[k][0] in open_), 0)
                    if depth and not any(x[0] in ("table", "ul", "ol") for x in stack[depth + 1:]):
                        close(depth)
        if tag in INLINE or tag in VOID:
            if tag in ("br", "td", "th", "img") and not stack[-1][2]:
                text.append(" ")
            if tag in VOID:
                if tag not in INLINE:
                    flush()
                continue
        else:
            flush()
        above = stack[-1]
        names = {x[1].lower(): x[2] or x[3] or x[4] or "" for x in NAMED.finditer(found[3])} if found[3].strip() else {}
        node = xxhash.xxh3_64_intdigest(f"{tag}.{names.get('class', '')}#{names.get('id', '')}", above[1]) >> 1
        if tag not in INLINE:
            above[4] = (above[4] * 31 + node) % PRIME
        inside = above[5] or tag in MAIN
        named = [names.get(x, "") for x in ("class", "id", "role")] if tag not in MAIN | {"body", "html"} else []
        if above[5] and named and (tag in HEADINGS or not COMMENT.search(named[1])):
            named[1] = ""  # the anchor of a section, whatever it is called
        comment = tag == "article" and article_seen and any(COMMENT.search(names.get(x, "")) for x in ("class", "id"))
        gone = above[2] or comment or tag in OUTSIDE and tag != "form" or article_seen and any(map(LIST.search, named))
        doubtful = not gone and (tag == "form" or "hidden" in names or not inside and (node in removed or tag == "header")
                                 or any(map(PART.search, named)))
        if doubtful and last_main < at:
            gone, doubtful = True, False
        if tag in MAIN and not gone:
            article_seen = article_seen or tag == "article"
            for x in stack:
                x[6] = True
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        else:
            stack.append([tag, node, gone, len(blocks), 0, inside, False, (len(nodes), text[:]) if doubtful else None])
    close(1)
    flush()
    return blocks, nodes


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")),
                                    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def style_features(pages: DataFrame) -> DataFrame:
    """(host, node, content, layout, page, bands): the elements of every page (host, html).

    `page` is a hash of the host and the page's text. One row of each page also has the
    bands of its text's MinHash signature.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, bands = [], [], []
            for k, (host, html) in enumerate(zip(batch.column(0), batch.column(1), strict=True)):
                blocks, nodes = read_page(html.as_py() or "")
                if nodes:
                    text = "\n".join(blocks)
                    page = xxhash.xxh3_64_intdigest(f"{host}\n{text}") >> 1
                    own = {(*x, page) for x in nodes}
                    rows += own
                    places += [k] * len(own)
                    bands += [signature(shingle_set(text, SHINGLE)).view(np.int64)] + [None] * (len(own) - 1)
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places, pa.int64())), *(pa.array(x, pa.int64()) for x in columns),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["host", "node", "content", "layout", "page", "bands"])

    return pages.select("host", "html").mapInArrow(
        features, "host string, node long, content long, layout long, page long, bands array<long>")


def near_copies(features: DataFrame) -> DataFrame:
    """(page, copy_of): pages with near copies on their host, and the page that stands for them."""
    banded = features.filter("bands is not null").select("host", "page", F.posexplode("bands").alias("no", "band")) \
        .select(F.xxhash64("host", "no", "band").alias("key"), "page")
    shared = banded.groupBy("key").agg(F.min("page").alias("first"), F.max("page").alias("last")).filter("first < last")
    links = stage(banded.join(shared, "key").select(F.col("first").alias("a"), F.col("page").alias("b")).distinct(),
                  "page-links")
    return components(links).select(F.col("id").alias("page"), F.col("component").alias("copy_of"))


def branch_importance(features: DataFrame, copies: DataFrame) -> DataFrame:
    """(host, node, pages, importance): the entropy of a node's contents and layouts on the host's pages.

    It is the mean entropy of samples of SAMPLE pages, from 0 if all pages agree to 1 if each
    has something there that no other page has. A page is judged by its rarest content at the node
    and the share of the other pages that have it too, so neither the number of pages nor that
    of near copies, which count as one page, changes the importance.
    """
    single = features.join(copies, "page", "left").withColumn("page", F.coalesce("copy_of", "page"))
    # A page's part of the entropy: the log of how rare its content is among SAMPLE pages, itself included.
    share = F.when(F.col("pages") > 1, (F.col("n") - 1) / (F.col("pages") - 1)).otherwise(0.0)
    rarity = sum(math.comb(SAMPLE - 1, k) * F.pow(share, F.lit(k)) * F.pow(1 - share, F.lit(SAMPLE - 1 - k))
                 * math.log(SAMPLE / (k + 1), SAMPLE) for k in range(SAMPLE))

    def difference(column: str) -> DataFrame:
        held = single.select("host", "node", column, "page").distinct()
        shared = held.groupBy("host", "node", column).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        rarest = held.join(shared, ["host", "node", column], "left").groupBy("host", "node", "page") \
            .agg(F.min(F.coalesce("n", F.lit(1))).alias("n"))
        alike = rarest.groupBy("host", "node", "n").agg(F.count(F.lit(1)).alias("times")) \
            .withColumn("pages", F.sum("times").over(Window.partitionBy("host", "node")))
        return alike.groupBy("host", "node").agg(
            F.first("pages").alias(f"{column}_pages"),
            (F.sum(rarity * F.col("times")) / F.first("pages")).alias(column))

    return difference("content").join(difference("layout"), ["host", "node"]).select(
        "host", "node", F.col("content_pages").alias("pages"),
        (CONTENT_WEIGHT * F.col("content") + (1 - CONTENT_WEIGHT) * F.col("layout")).alias("importance"))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """(id, text): the main text of every page, its blocks in page order with a blank line between.

    Character references are decoded and white space inside a block becomes one space. A
    null or empty page has an empty text; pages without a URL form one host. Other columns
    of `pages` are ignored.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    pages = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                         F.col(html_col).cast("string").alias("html"))
    features = stage(style_features(pages), "style-features")
    templates = stage(branch_importance(features, near_copies(features)).filter(
        (F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE)).select("host", "node"), "template-branches")
    by_host = templates.groupBy("host").agg(F.collect_list("node").alias("removed"))
    if templates.count() <= BROADCAST_BRANCHES:
        by_host = F.broadcast(by_host)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(read_page(html.as_py() or "", frozenset(removed.as_py() or ()))[0])
                     for html, removed in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return pages.join(by_host, "host", "left").select("id", "html", "removed") \
        .mapInArrow(extract, f"id {kind}, text string").withColumnRenamed("id", id_col)
