"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass decides the
clear blocks: those in menus, sidebars and the like or with mostly link text are
boilerplate, and those with enough stop words and length are text.  The second
pass gives each undecided short block the label of its nearest decided
neighbours.  Where a page marks its article, only blocks inside it can be text
and only they count as neighbours.

Stop words are known for four languages only, and lists or terse prose have few.
So a long block without them is text in a marked article, and elsewhere unless it
stands between boilerplate.  Where no block is clearly text, all that is not
boilerplate by itself is text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from polarmine.llm.tables import map_batches

# The rest of a tag.  Quotes count only where a value begins, and a tag without an end runs to the end of the page, as
# in browsers; no part is ever read twice.
REST = r"((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[\"'])*+)(?:>|\Z)"
# Comments, elements whose content is no text, declarations, and other tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|iframe|svg|title|select|textarea|button|object)\b{REST}.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*){REST}", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter nobr "
             "output picture progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr "
             "br".split())
CONTAINERS = set("nav header footer aside form fieldset dialog menu article main section div ul ol dl table".split())
BOILER_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu"}
BOILER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog"}
# Words in class and id attributes that name menus, notices, adverts and reader comments.
BOILER_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer login menu modal nav navbar navigation newsletter notice pagination pager popup promo promotion related "
    "respond share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split())
# Of these, the ones that layouts around an article are named after, as in ``content-sidebar-wrap``.
LAYOUT_WORDS = set("banner footer header menu modal nav navbar navigation sidebar toolbar widget".split())
# Words that follow in the name of the element itself, as in ``comment-list``, and for words of no layout ``ad-wrapper``.
PART_WORDS = set("area articles bar block box button buttons form icons inner item items link links list module panel "
                 "posts section signup stories text title widgets".split())
PLACE_WORDS = set("bottom container content left middle right slot top unit wrap wrapper".split())
# Words before the name of something that the element only has or lacks, or stands beside.
ABOUT_WORDS = set("has have hide no show with without".split())
BESIDE_WORDS = set("both content left right".split())
NAMED = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
ROLE = re.compile(r"\brole\s*=\s*[\"']?(\w+)", re.I)
HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.I)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = set(
    "the of and to in is that for it was with as on be at by this are from or an not but have you "
    "der die das und ist nicht von den mit dem ein eine zu auf für im sich des auch es an als "
    "le la les et est un une des du que qui dans pour pas au sur en ce il ne se "
    "el los las del una por con para no su lo al como más y se".split())

MOST_LINKS = 0.5
STOP_SHARE = 0.15
LONG_BLOCK = 70


@dataclass
class Block:
    """Text between two block-level tags; ``zone`` is its place on the page."""

    zone: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def names_boilerplate(name: str, in_article: bool) -> bool:
    """Whether one class or id says that its element is boilerplate, not just that it has to do with some."""
    words = [word for word in re.findall(r"[^\W\d_]+", name.lower()) if len(word) > 1]
    for i, word in enumerate(words):
        if word in BOILER_WORDS or (word == "header" and not in_article):
            layout = word in LAYOUT_WORDS
            before, after = set(words[:i]), set(words[i + 1:]) - BOILER_WORDS - PART_WORDS
            if not (before & ABOUT_WORDS or word == "sidebar" and before & BESIDE_WORDS
                    or (after if layout else after - PLACE_WORDS)):
                return True
    return False


def zone_of(tag: str, attributes: str, outer: str) -> str:
    """``boiler``, ``article`` or ``page``, for an element inside zone ``outer``."""
    if tag == "main" and not HIDDEN.search(NAMED.sub("", attributes or "")):
        return "article"  # a page has one, and it is never part of a menu or sidebar
    if outer == "boiler" or tag in BOILER_TAGS or (tag == "header" and outer != "article"):
        return "boiler"
    if attributes:
        names = " ".join("".join(name) for name in NAMED.findall(attributes)).split()
        role = ROLE.search(attributes)
        if (HIDDEN.search(NAMED.sub("", attributes)) or role and role[1].lower() in BOILER_ROLES
                or any(names_boilerplate(name, outer == "article") for name in names)):
            return "boiler"
    return "article" if tag == "article" else outer


def blocks_of(page: str) -> list[Block]:
    """Cut a page into blocks; elements that were never closed end with their container."""
    open_, count, blocks, block, in_link, at = [], Counter(), [], Block("page"), False, 0

    def text(end: int) -> None:
        if end > at:
            part = page[at:end]
            block.parts.append(part)
            block.linked += len(part) if in_link else 0

    for found in MARKUP.finditer(page):
        text(found.start())
        at = found.end()
        closing, tag, attributes = found[3], (found[4] or "").lower(), found[5]
        if not tag:
            if found[1]:
                block.parts.append(" ")
            continue
        if tag == "a":
            in_link = not closing
        if tag in INLINE:
            if tag == "br":
                block.parts.append(" ")
            continue
        if tag in CONTAINERS:
            if not closing:
                open_.append((tag, zone_of(tag, attributes, open_[-1][1] if open_ else "page")))
                count[tag] += 1
            elif count[tag]:
                ended = None
                while ended != tag:
                    ended = open_.pop()[0]
                    count[ended] -= 1
        in_link = False
        blocks.append(block)
        block = Block(open_[-1][1] if open_ else "page")
    text(len(page))
    return [*blocks, block]


def classify(text: str, linked: int) -> str:
    """First pass: ``text``, ``boiler``, or ``long`` or ``short`` if the block alone does not tell."""
    if linked > MOST_LINKS * len(text):
        return "boiler"
    words = text.lower().split()
    if len(text) < LONG_BLOCK:
        return "short"
    return "text" if sum(map(STOP_WORDS.__contains__, words)) >= STOP_SHARE * len(words) else "long"


def settle(labels: list[str], marked: bool) -> list[str]:
    """Decide the long blocks, and the short ones too where no block is clearly text."""
    if "text" not in labels:
        return ["boiler" if label == "boiler" else "text" for label in labels]
    before, after, left, settled = "text", "text", [], list(labels)
    for label in labels:
        before = label if label in ("text", "boiler") else before
        left.append(before)
    for i in range(len(labels) - 1, -1, -1):
        after = labels[i] if labels[i] in ("text", "boiler") else after
        if labels[i] == "long":
            settled[i] = "text" if marked or "text" in (left[i], after) else "boiler"
    return settled


def inherit(labels: list[str], default: str) -> list[str]:
    """Second pass: undecided blocks take the label of the nearest decided one; text wins a tie."""
    before, distance, nearest = None, 0, []
    for label in labels:
        before, distance = (label, 0) if label != "short" else (before, distance + 1)
        nearest.append((distance, before))
    after, distance = None, 0
    for i in range(len(labels) - 1, -1, -1):
        after, distance = (labels[i], 0) if labels[i] != "short" else (after, distance + 1)
        options = [(d, label != "text", label) for d, label in (nearest[i], (distance, after)) if label]
        nearest[i] = min(options)[2] if options else default
    return nearest


def extract(page: str) -> str:
    """The main text: its blocks in page order, one to a line."""
    found = []
    for block in blocks_of(page):
        if block.zone != "boiler" and block.parts:
            text = " ".join(html.unescape("".join(block.parts)).split())
            if text:
                found.append((block.zone, text, block.linked))
    marked = any(zone == "article" for zone, _, _ in found)
    found = [(text, linked) for zone, text, linked in found if zone == "article" or not marked]
    labels = inherit(settle([classify(*block) for block in found], marked), "text")
    return "\n".join(text for (text, _), label in zip(found, labels) if label == "text")


def _extract():
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [extract(value.as_py() or "") for value in batch.column("html")]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return convert


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A
    null, empty or text-free page has an empty text.  Every row gives a row.
    """
    return map_batches(pages.select("page_id", "url", "html"), _extract,
                       "page_id long, url string, text string, n_chars long")
