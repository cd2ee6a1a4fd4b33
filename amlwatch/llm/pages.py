"""Main text of web pages, with each site's template removed.

Element subtrees, in and outside the article, are hashed and counted for each
host.  Those that recur on its pages are its template and are deleted.
Elements that never hold main text, such as menus and scripts, are deleted by
their tag, role or class name, because their wording can differ on every page.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.functions.materialize import checkpointed
from amlwatch.llm.tables import read
from amlwatch.llm.urlfilter import url_parts

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
BOILERPLATE = RAW | set("head nav header footer aside form button select svg canvas object dialog menu".split())
#: Elements with a class, id or role made of these words, and of words for places, hold no main text.
BESIDE = set("ad ads advert advertisement advertising comment comments newsletter promo promotion respond sponsor sponsored subscribe".split())
NAMES = BESIDE | set(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer header menu nav navbar navigation notice popup related share sharing sidebar social".split()
)
PLACES = set("area bar block bottom box buttons container content form global left links list main page posts primary right secondary section site top widget wrapper".split())
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CLOSES_P = set("address article blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SPACE = re.compile(r"\s+")
#: Inside an article these recur by chance, and are template only together with what holds them.
PIECES = HEADINGS | set("p li dt dd td th tr caption figcaption".split())
#: Subtrees meet their host's template in so many groups, so that a large site is spread over tasks.
HOST_PARTS = 32
BASE, PRIME = 0x1F3D5B79A2C4E6F1 % ((1 << 61) - 1), (1 << 61) - 1


def named(labels: str, names: set[str]) -> bool:
    """Whether one of the labels consists of ``names`` and words for places only, such as site-header."""
    for label in labels.lower().split():
        words = set(re.split(r"[_-]+", label)) - {""}
        if words & names and words <= names | PLACES:
            return True
    return False


class Element:
    __slots__ = ("tag", "dropped", "parts")

    def __init__(self, tag: str, dropped: bool = False) -> None:
        self.tag, self.dropped, self.parts = tag, dropped, []


def parse(html: str) -> Element:
    """The page as a tree; unclosed elements end with their parent.

    Whatever holds the main element is kept, and so is a form around the page's
    first article.  Articles in sidebars and comments go with these, unless the
    page has no other.  Within an article only comments, adverts and the like
    are known by their name.
    """
    root = Element("")
    held, spare = False, []
    stack, at = [root], 0
    while found := TOKEN.search(html, at):
        if found.start() > at:
            stack[-1].parts.append(unescape(html[at : found.start()]))
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in CLOSES_P or tag == "li":
            own = "li" if tag == "li" else "p"
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == own:
                    del stack[i:]
                    break
                if stack[i].tag not in INLINE and stack[i].tag != "p":
                    break
        labels = " ".join(next(filter(None, m), "") for m in LABEL.findall(found[3]))
        unnamed = tag in ("html", "body", "article", "main") or tag in HEADINGS
        names = BESIDE if labels and any(holder.tag in ("article", "main") for holder in stack) else NAMES
        element = Element(tag, tag in BOILERPLATE or not unnamed and named(labels, names))
        if tag == "main" or tag == "article" and not held:
            for holder in stack:
                holder.dropped &= tag != "main" and holder.tag != "form"
            held = held or not any(holder.dropped for holder in stack)
            spare = spare or stack[:]
        stack[-1].parts.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not found[3].endswith("/"):
            stack.append(element)
    stack[-1].parts.append(unescape(html[at:]))
    for holder in [] if held else spare:
        holder.dropped = False
    return root


def outline(root: Element, forms: bool = False) -> tuple[str, int, list[tuple[int, int, int]]]:
    """The page's text, its hash, and (hash, first line, end line) of its subtrees.

    The text is that inside articles, or all of it where there are none, with
    one line for each block.  Subtrees with the same lines are listed once.
    Forms are left out unless the page has no other text.
    """
    blocks: list[list[str]] = [[]]
    inside: set[int] = set()  # numbers of the blocks that belong to an article
    spans: set[tuple[int, int]] = set()
    stack: list[tuple[Element, int, bool, int]] = [(root, 0, False, 0)]
    while stack:
        element, i, article, first = stack.pop()
        if i == 0:
            article |= element.tag in ("article", "main")
            if element.tag not in INLINE:
                blocks.append([])
            first = len(blocks) - 1
        if i < len(element.parts):
            stack.append((element, i + 1, article, first))
            part = element.parts[i]
            if isinstance(part, str):
                blocks[-1].append(part)
                if article:
                    inside.add(len(blocks) - 1)
            elif part.tag == "br":
                blocks[-1].append(" ")
            elif not part.dropped or forms and part.tag == "form":
                stack.append((part, 0, article, 0))
            elif part.tag not in INLINE:
                blocks.append([])
        elif element.tag not in INLINE:
            if element.tag not in ("", "html", "body") and not (article and element.tag in PIECES):
                spans.add((first, len(blocks)))
            blocks.append([])
    lines = [SPACE.sub(" ", "".join(b)).strip() for b in blocks]
    chosen = {n for n in inside if lines[n]} or {n for n, line in enumerate(lines) if line}
    if not chosen and not forms:
        return outline(root, forms=True)
    # Running hashes give the hash of any run of lines without reading it again.
    hashes, powers, filled, at = [0], [1], [0], [0]
    for n, line in enumerate(lines):
        if line:
            hashes.append((hashes[-1] * BASE + xxhash.xxh64_intdigest(line)) % PRIME)
            powers.append(powers[-1] * BASE % PRIME)
        filled.append(len(hashes) - 1)
        at.append(at[-1] + (n in chosen))
    found = {
        ((hashes[filled[b]] - hashes[filled[a]] * powers[filled[b] - filled[a]]) % PRIME, at[a], at[b])
        for a, b in spans
        if filled[a] < filled[b]
    }
    text = "\n".join(lines[n] for n in sorted(chosen))
    return text, xxhash.xxh64_intdigest(text) - (1 << 63), sorted(found)


def extract_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """``pages`` (url, html) with ``text``, the main text with one line for each block.

    A subtree is template if pages of its host with at least ``min_pages``
    different texts have it, however large the host is.  Copies of a page count
    once, so that an article published at several addresses stays.  Null html
    gives an empty text; an input column named text is replaced.
    """

    @F.pandas_udf("id long, hash array<long>, first array<long>, end array<long>")
    def outlines(htmls: pd.Series) -> pd.DataFrame:
        rows = [outline(parse(h or ""))[1:] for h in htmls]
        return pd.DataFrame([(key, *([t[k] for t in found] for k in range(3))) for key, found in rows], columns=["id", "hash", "first", "end"])

    @F.pandas_udf("text string, id long")
    def texts(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([outline(parse(h or ""))[:2] for h in htmls], columns=["text", "id"])

    # A page is known by its content, so that its text need not be stored to find it again.
    page = F.struct(*[F.col(f"`{name}`") for name in pages.columns if name != "text"])
    hosts = pages.select("html", F.xxhash64(url_parts("url")[0]).alias("_host"), page.alias("_row")).withColumn("_key", F.xxhash64("_host", "html"))
    parsed = checkpointed(hosts.select("_host", "_key", outlines("html").alias("_page")))
    subtrees = parsed.select("_host", "_key", F.col("_page.id").alias("_id"), F.inline(F.arrays_zip("_page.hash", "_page.first", "_page.end")))
    subtrees = subtrees.withColumn("hash", F.xxhash64("_host", "hash")).drop("_host")
    template = (
        subtrees.select("hash", "_id").distinct().groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
        .select("hash", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)).cast("array<long>")).alias("_part"))
    )
    repeated = (
        subtrees.where("first < end").withColumn("_part", F.pmod("_key", F.lit(HOST_PARTS))).join(template, ["hash", "_part"])
        .groupBy("_key", "_id").agg(F.collect_set(F.struct("first", "end")).alias("_repeated"))
    )
    own = F.expr("array_join(filter(split(text, '\n'), (line, i) -> NOT exists(_repeated, r -> r.first <= i AND i < r.end)), '\n')")
    whole = hosts.withColumn("_page", texts("html")).withColumns({"text": F.col("_page.text"), "_id": F.col("_page.id")}).drop("_page", "_host")
    return (
        whole.join(repeated, ["_key", "_id"], "left").withColumn("text", F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(own))
        .select("_row.*", "text")
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
