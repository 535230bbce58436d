"""Main text of web pages, with each site's template removed.

Menus, notices and footers recur on a site's pages while articles do not. Every element subtree is
hashed over the whole page, Spark counts on how many pages of its host each hash occurs, and subtrees that
recur are deleted. Names decide only about what is left, such as reader comments, which differ on every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import html_text
from touchline.llm.html_text import Element
from touchline.llm.tables import Workspace, unused_names

#: Elements that never hold article text.
OTHER_CONTENT = frozenset(
    "head script style noscript template iframe object embed svg canvas audio video nav header footer aside form button select input textarea dialog menu title noembed noframes".split()
)
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
#: Words of class and id names that mark other content, alone or with words that only tell its place.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement adsense sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs sidebar widget footer header masthead "
    "cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended comment comments disqus reply replies".split()
)
PLACE_NAMES = frozenset("site page main top bottom left right upper lower inner outer area bar block box container content group holder item items links list panel row section thread wrap wrapper".split())
_NAME_WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
#: Elements that hold running text. Their class names tell its look or topic, not its purpose.
RUNNING_TEXT = html_text.INLINE | frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption li dt dd tr td th".split())
DECLARED = ("article", "main")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def other_content(element: Element) -> bool:
    """True for elements that by name, role, class, id or style are not part of an article."""
    if element.name == "header" and _inside(element, DECLARED):
        return False
    if element.name in OTHER_CONTENT:
        return True
    if not element.attributes.strip() or element.name in ("html", "body") or element.name in DECLARED and not _inside(element, DECLARED):
        return False
    if (element.attribute("role") or "").lower() in OTHER_ROLES or element.attribute("aria-hidden") == "true" or element.attribute("hidden") is not None:
        return True
    if _HIDDEN.search(element.attribute("style") or ""):
        return True
    if element.name in RUNNING_TEXT:
        return False
    for name in f"{element.attribute('class') or ''} {element.attribute('id') or ''}".split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words & OTHER_NAMES and words <= OTHER_NAMES | PLACE_NAMES:
            return True
    return False


def _inside(element: Element, names: tuple[str, ...]) -> bool:
    while element := element.parent:
        if element.name in names:
            return True
    return False


def _length(root: Element, skip) -> dict[int, int]:
    """Characters of text, without white space, that each element holds once those to skip are gone, by identity."""
    found: dict[int, int] = {}
    for element in html_text.elements(root):
        own = sum(found[id(c)] if isinstance(c, Element) else len("".join(c.split())) for c in element.children)
        found[id(element)] = 0 if element is not root and skip(element) else own
    return found


def main_part(root: Element, skip) -> Element:
    """The innermost ``article`` or ``main`` that holds over half of the text that is left of the page, else the whole page."""
    length = _length(root, skip)
    for element in html_text.elements(root):
        if element.name in DECLARED and 2 * length[id(element)] > length[id(root)]:
            return element
    return root


def recurring_candidates(root: Element) -> tuple[int, list[int]]:
    """A hash that tells the page's content from others, and the distinct hashes of subtrees that could belong to a template.

    An article and all that surrounds it are none, nor are its paragraphs and headings: other pages may repeat them.
    """
    html_text.hash_subtrees(root)
    content, around, found = root.digest, set(), set()
    for element in html_text.elements(root):
        if element.name in DECLARED or id(element) in around:
            around.add(id(element.parent))
            if element.name in DECLARED:
                content = element.digest
        elif element.name not in html_text.INLINE and element.name not in ("", "html", "body", "br"):
            if element.name in ("div", "section", "ul", "ol", "table") or not _inside(element, DECLARED):
                found.add(element.digest)
    return content, sorted(found)


def template_subtrees(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """(host, template) with the subtrees found on at least ``min_pages`` pages and ``min_share`` of a host's pages; input (host, html).

    Pages with the same content count once, so a page stored many times doesn't become its own template.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, contents, digests = [], [], []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                content, found = recurring_candidates(html_text.parse(page.as_py() or ""))
                hosts.extend([host] * len(found))
                contents.extend([content] * len(found))
                digests.extend(found)
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(contents, pa.int64()), pa.array(digests, pa.int64())], ["host", "content", "digest"])

    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    counts = pages.mapInArrow(run, "host string, content long, digest long").distinct().groupBy("host", "digest").count().where(F.col("count") >= min_pages)
    return counts.join(sizes, "host").where(F.col("count") >= min_share * F.col("pages")).groupBy("host").agg(F.collect_list("digest").alias("template"))


def main_text(pages: DataFrame, url: str = "url", source: str = "html", min_pages: int = 8, min_share: float = 0.01) -> DataFrame:
    """``pages`` with the column ``main_text`` added: blocks of article text joined by line breaks.

    A null or empty page, or one without article text, gives an empty string. Pages whose URL has no
    host are one host together. Rows may repeat, and all columns of ``pages`` stay as they are. A
    host's template holds at most 1 / ``min_share`` times the subtrees of one page, however many pages it has.
    """
    work = Workspace(pages.sparkSession, "site-templates")
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    templates = work.store(template_subtrees(pages.select(host.alias("host"), F.col(source)), min_pages, min_share))

    @F.pandas_udf("string")
    def extract(html, template):
        texts = []
        for page, recurring in zip(html, template):
            root = html_text.parse(page or "")
            gone = frozenset(recurring_candidates(root)[1]).intersection(recurring if recurring is not None else ())
            skip = lambda e: e.digest in gone or other_content(e)
            body = main_part(root, skip)
            texts.append("\n".join(html_text.blocks(body, lambda e: e is not body and skip(e))))
        return type(html)(texts)

    own, template = unused_names(pages, "host", "template")
    joined = pages.withColumn(own, host).join(templates.select(F.col("host").alias(own), F.col("template").alias(template)), own, "left")
    return joined.withColumn("main_text", extract(F.col(source), F.col(template))).select(*(F.col(f"`{c}`") for c in pages.columns if c != "main_text"), "main_text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
