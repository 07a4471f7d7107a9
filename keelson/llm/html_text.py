"""Extract the main text of web pages by how much prose each tag path of a page holds.

A page is read into blocks of text, each at the end of a path of tags from the root (``body/div.content/p``).
Text outside links and its punctuation marks are summed for every path: articles have long, punctuated blocks,
menus and notices short ones. The two ratios to the number of blocks are smoothed over neighbouring paths and
fused into one score; paths far below the best are dropped, and the nodes that hold the others are the content.
Elements that say what they are, such as ``nav`` or a ``div`` of the class ``comments``, are left out first.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that never hold a part of an article.
LEFT_OUT = frozenset("template object svg canvas audio video nav aside footer button select dialog menu search".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
IN_HEAD = frozenset("base link meta template".split())
# Blocks that stand in a text; other blocks hold texts.
TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr td th figure figcaption hr details summary".split()
)
HOLDERS = frozenset("html body div section article main header hgroup form fieldset address center aside footer nav menu dialog search legend".split())
BLOCKS = TEXT_BLOCKS | HOLDERS
# A start tag closes open elements of its group, up to the element that holds the group.
CLOSES = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}
# Words in a class, an id or a role by which pages name what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs header masthead topbar footer copyright comment comments commentlist respond reply replies disqus cookie cookies consent "
    "gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login share sharing social related "
    "recommended widget toolbar pagination pager contentinfo complementary search hidden".split()
)
# A tag with its attributes; a quote counts only after an equals sign.
TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(?=[\s/]|$))""", re.I)
# What these elements hold isn't read for tags.
RAW = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "title", "textarea", "iframe", "noscript")}
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")
MARKS = re.compile(r"[.,;:!?…。，、！？；：]")
# Paths whose score is at least this share of the best one are content; being in an article counts this many times.
KEPT_SHARE = 0.4
ARTICLE_WEIGHT = 3.0


class PageReader:
    """Reads a page into blocks: their text, their path, and the elements around them that may not be content."""

    def __init__(self, html: str):
        # One entry for every path: its parent, its last tag, whether it is in an article.
        self.parents, self.tags, self.in_article, self.known = [-1], [""], [False], {}
        # Open elements: tag, path, nearest surrounding element that may not be content, whether it is left out.
        self.open = [("", 0, -1, False)]
        self.open_tags = Counter()
        self.around = []  # for each such element: the next one around it
        self.blocks = []  # path, text, characters outside links, surrounding element
        self.pieces, self.prose, self.at = [], 0, None
        self.read(html)
        self.end_block()

    def read(self, html: str) -> None:
        """Go through the page's tags and texts. A tag or comment that never ends takes the rest of the page."""
        at = 0
        while (tag_at := html.find("<", at)) >= 0:
            after = html[tag_at + 1 : tag_at + 2]
            found = TAG.match(html, tag_at)
            if not found and not (after.isascii() and after.isalpha()) and after not in ("/", "!", "?"):
                self.text(html[at : tag_at + 1])
                at = tag_at + 1
                continue
            self.text(html[at:tag_at])
            if found:
                slash, tag, attributes = found.groups()
                tag, at = tag.lower(), found.end()
                if slash:
                    self.end_tag(tag)
                elif tag not in RAW:
                    self.start_tag(tag, attributes)
                elif end := RAW[tag].search(html, at):
                    at = html.find(">", end.end()) + 1 or len(html)
                else:
                    return
            else:
                mark = "-->" if html.startswith("<!--", tag_at) else ">"
                at = html.find(mark, tag_at + 2)
                if at < 0:
                    return
                at += len(mark)
        self.text(html[at:])

    def end_block(self) -> None:
        if self.at is None:
            self.pieces = []
            return
        text = " ".join("".join(self.pieces).split())
        self.blocks.append((self.at[0], text, min(self.prose, len(text)), self.at[1]))
        self.pieces, self.prose, self.at = [], 0, None

    def close_last(self) -> None:
        tag = self.open.pop()[0]
        self.open_tags[tag] -= 1
        if tag in BLOCKS:
            self.end_block()

    def close_group(self, group: tuple[str, ...], holders: tuple[str, ...] | frozenset[str]) -> None:
        if any(self.open_tags[tag] for tag in group):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in group:
                    while len(self.open) > i:
                        self.close_last()
                    return
                if self.open[i][0] in holders:
                    return

    def start_tag(self, tag: str, attributes: str) -> None:
        if self.open_tags["head"] and tag not in IN_HEAD:
            self.close_group(("head",), ())
        if tag in BLOCKS:
            self.end_block()
            self.close_group(("p",), BLOCKS)
            if tag in CLOSES:
                self.close_group(*CLOSES[tag])
        if tag in VOID:
            self.pieces.append(" ")
            return
        _, path, around, left_out = self.open[-1]
        said = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = f"{said.get('class', '')} {said.get('id', '')} {said.get('role', '')}"
        article = tag in ("article", "main") or said.get("role") in ("article", "main")
        if tag in BLOCKS:
            label = f"{tag}.{said.get('class', '')}" if tag in HOLDERS else tag
            key = (path, label)
            if key not in self.known:
                self.known[key] = len(self.tags)
                self.parents.append(path)
                self.tags.append(tag)
                self.in_article.append(self.in_article[path] or article)
            path = self.known[key]
        left_out = left_out or tag in LEFT_OUT or tag == "head" or "hidden" in said or said.get("aria-hidden") == "true"
        left_out = left_out or "display:none" in said.get("style", "").replace(" ", "")
        if tag not in ("html", "body"):
            # An article is named as a whole, other elements by any word.
            words = names.lower().split() if article else [w.lower() for w in NAME_PART.findall(names)]
            if tag == "form" or (tag == "header" and not self.in_article[path]) or not SURROUNDINGS.isdisjoint(words):
                self.around.append(around)
                around = len(self.around) - 1
        self.open.append((tag, path, around, left_out))
        self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self.close_group((tag,), ())
        elif tag in BLOCKS:
            self.end_block()

    def text(self, data: str) -> None:
        _, path, around, left_out = self.open[-1]
        if data and not left_out:
            if self.at is None and not data.isspace():
                self.at = path, around
            self.pieces.append(unescape(data))
            if not self.open_tags["a"]:
                self.prose += len(data)


def without_surroundings(page: PageReader) -> list[tuple[int, str, int]]:
    """The blocks outside elements that surround an article. Such an element is a part of the page's frame, and no
    surrounding, if it holds the main heading and most of the text."""
    inside, heading, total = Counter(), set(), 0
    held = Counter()
    for path, _, prose, around in page.blocks:
        held[around] += prose
        total += prose
        if page.tags[path] == "h1":
            heading.add(around)
    # Inner elements have higher numbers than those around them.
    for i in range(len(page.around) - 1, -1, -1):
        inside[i] += held[i]
        inside[page.around[i]] += inside[i]
        if i in heading:
            heading.add(page.around[i])
    surrounds = {-1: False}
    for i, outer in enumerate(page.around):
        surrounds[i] = surrounds[outer] or not (i in heading and 2 * inside[i] > total)
    return [(path, text, prose) for path, text, prose, around in page.blocks if not surrounds[around]]


def content_paths(page: PageReader, blocks: list[tuple[int, str, int]]) -> np.ndarray:
    """For every path whether its blocks are content."""
    if not blocks:
        return np.zeros(len(page.tags), bool)
    count, prose, marks = (np.zeros(len(page.tags)) for _ in range(3))
    for path, text, outside_links in blocks:
        count[path] += 1
        prose[path] += outside_links
        marks[path] += len(MARKS.findall(text)) if outside_links else 0
    used = np.flatnonzero(count)
    ratios = np.stack([prose[used], marks[used]]) / count[used]
    padded = np.pad(ratios, ((0, 0), (1, 1)), mode="edge")
    smooth = (padded[:, :-2] + 2 * padded[:, 1:-1] + padded[:, 2:]) / 4
    score = np.sqrt(ratios[0] * smooth[0]) * (1 + np.sqrt(ratios[1] * smooth[1]))
    score *= np.where(np.array(page.in_article)[used], ARTICLE_WEIGHT, 1.0)
    kept = np.zeros(len(page.tags), bool)
    for path in used[score >= KEPT_SHARE * score.max(initial=0.0)]:
        # The node that holds the text, or the whole article around it.
        while page.tags[path] in TEXT_BLOCKS or (page.in_article[path] and page.in_article[page.parents[path]]):
            path = page.parents[path]
        kept[path] = True
    for path in range(1, len(kept)):
        parent = page.parents[path]
        # What stands beside text right in the body is not a part of it.
        kept[path] |= kept[parent] and (page.tags[parent] not in ("", "html", "body") or page.tags[path] in TEXT_BLOCKS)
    return kept | (np.array(page.tags) == "h1")


def extract(html: str) -> str:
    """The main text of a page, one line for each block."""
    page = PageReader(html)
    blocks = without_surroundings(page)
    kept = content_paths(page, blocks)
    return "\n".join(text for path, text, _ in blocks if kept[path])


def main_text(html: Column) -> Column:
    """The main text of a page's html; null and pages without text give the empty text."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "") for page in pages], pa.string())

    return of(html)


def extract_pages(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with its html replaced by the main text of every whole page.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and hidden parts are left out. Character
    references are decoded, and white space inside a block is one space. Rows keep their other columns; a column
    named ``out`` is replaced.
    """
    return pages.withColumn("_main_text", main_text(F.col(html_col))).drop(html_col, out).withColumnRenamed("_main_text", out)
