"""The main text of a web page, found by scoring its element tree.

Every text block passes points for its length and commas to the elements around it, fewer with each level; an
element's points shrink by the share of its text that is links. The best element and those of its siblings that
score alike hold the article. Without an ``article`` element, so does what stands beside them, up to the element that
also holds the title, except for links and copyright lines. Menus, headers, footers, sidebars, notices, adverts, forms,
reader comments, scripts and styles never count, wherever they stand. Elements are known as such by name or role, or by
words in their class and id. Words that articles use as well, such as ``related`` or ``notice``, count only for elements
that are short or mostly links; headings and the article's own header stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*>""", re.S)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "annotation", "annotation-xml"}
#: Elements that start a new block of text.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section select summary table tbody td
tfoot th thead tr ul video audio""".split())
#: Elements that are never part of an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "fieldset", "video", "audio"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
#: Words in class names and ids that mark such elements.
MARKS = set("""ad ads advert adverts advertisement advertising sponsor sponsored nav navbar navigation breadcrumb breadcrumbs
sidebar masthead cookie cookies consent comment comments disqus replies newsletter subscribe signup login pagination pager""".split())
#: Words that do so only in short elements or lists of links.
HINTS = set("""promo promotion banner menu footer header notice notices alert popup modal overlay reply respond form share sharing
social related recommended widget toolbar""".split())
#: Words that tell an article's own header from the site's.
OWN = {"entry", "post", "article", "story", "content"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SHORT = 200
COPYRIGHT = re.compile(r"(?:©|\(c\)|copyright\b)", re.I)
VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "param", "track"}
#: What an opening tag closes when it is still open.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Element:
    """One element that can hold blocks of text."""

    __slots__ = ("tag", "parent", "aside", "hinted", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False, hinted: bool = False):
        self.tag, self.parent, self.aside, self.hinted = tag, parent, aside, hinted
        self.points, self.chars, self.linked = 0.0, 0, 0

    def count(self, chars: int, linked: int) -> None:
        """Add a block's length and that of its links here and in all elements around."""
        node: Element | None = self
        while node is not None:
            node.chars += chars
            node.linked += linked
            node = node.parent

    def within(self, others: set[Element]) -> bool:
        node: Element | None = self
        while node is not None and node not in others:
            node = node.parent
        return node is not None


def furniture(tag: str, attributes: str, stack: list[Element]) -> tuple[bool, bool]:
    """Whether an element is page furniture by its name, role, class or id, and whether it may be."""
    inside = any(e.tag in ("article", "main") for e in stack)
    if tag in ASIDE or tag == "header" and not inside:
        return True, False
    if not attributes or tag in HEADINGS or tag in ("html", "body", "main", "article"):
        return False, False
    hinted = False
    for name, *values in re.findall(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", attributes, re.I):
        words = re.split(r"[^a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(values)).lower())
        if not (ROLES if name.lower() == "role" else MARKS).isdisjoint(words):
            return True, False
        hinted |= not HINTS.isdisjoint(words) and not ("header" in words and (inside or not OWN.isdisjoint(words)))
    return False, hinted


def blocks_of(html: str) -> list[tuple[Element, str]]:
    """The page's blocks of text outside its furniture, each with the element that holds it."""
    root = Element("", None)
    stack, found, buffer, hints = [root], [], [], []
    linked = in_link = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(buffer).split()) if buffer else ""
        if text and not stack[-1].aside:
            found.append((stack[-1], text, min(linked, len(text))))
            stack[-1].count(len(text), min(linked, len(text)))
        buffer.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            buffer.append(unescape(text) if "&" in text else text)
            linked += in_link * len(buffer[-1].strip())

    def close(level: int) -> None:
        flush()
        del stack[level:]

    while match := TAG.search(html, at):
        add(html[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if tag == "a":
                in_link = 0
            elif tag in BLOCKS and (level := next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)):
                close(level)
            continue
        if tag in RAW:
            if not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "br":
            buffer.append(" ")
        elif tag == "a":
            in_link = 1
        elif tag in BLOCKS:
            flush()
            if stack[-1].tag == "p" or stack[-1].tag in CLOSES.get(tag, ()):
                stack.pop()
            if tag not in VOID:
                aside, hinted = furniture(tag, match[3], stack)
                stack.append(Element(tag, stack[-1], stack[-1].aside or aside, hinted))
                hints += [stack[-1]] * hinted
    add(html[at:])
    flush()
    dropped = {e for e in hints if e.linked >= 0.5 * e.chars or e.chars < SHORT and e.tag != "p"}
    if dropped:
        gone = [element.within(dropped) for element, _, _ in found]
        for (element, text, links), out in zip(found, gone):
            if out:
                element.count(-len(text), -links)
        found = [block for block, out in zip(found, gone) if not out]
    return [(element, text) for element, text, _ in found]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty where a page has none."""
    blocks = blocks_of(html or "")
    scored: set[Element] = set()
    for element, text in blocks:
        points = (len(text) >= 25) + text.count(",") + min(len(text) / 100, 3)
        node = element.parent if element.tag in ("p", "pre", "li", "td", "dd", "dt", *HEADINGS) else element
        level = 1
        while node is not None:
            node.points += points / level
            scored.add(node)
            node, level = node.parent, level + 1 if level > 1 else 2
    if not scored:
        return ""
    worth = {e: e.points * (1 - e.linked / max(e.chars, 1)) for e in scored}
    order = {e: i for i, e in enumerate(dict.fromkeys(e for e, _ in blocks))}
    best = max(scored, key=lambda e: (worth[e], e.tag in ("article", "main"), -order.get(e, 0)))
    node: Element | None = best
    while node is not None:  # an article that is split in sections is one text
        if node.tag == "article":
            best = node
        node = node.parent
    kept = {best} | {e for e in scored if e.parent is best.parent and e.parent is not None and worth[e] >= max(3, 0.2 * worth[best])}
    around: set[Element] = set()
    if best.tag != "article":
        top = best.parent or best
        titles = [e for e, _ in blocks if e.tag == "h1"]
        while titles and top.parent is not None and not any(e.within({top}) for e in titles):
            top = top.parent
        around = {top}
    return "\n".join(text for element, text in blocks if element.within(kept)
                     or element.within(around) and element.linked < 0.5 * element.chars and not COPYRIGHT.match(text)
                     or element.parent is best.parent and element.tag == "p" and len(text) >= 80 and element.linked < 0.25 * len(text))


def extract_text(html: Column | str) -> Column:
    """The main text of each page of a column."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, its main ``text`` (empty if none) and ``n_chars``, its code points."""
    return (pages.select("page_id", "url", extract_text(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
