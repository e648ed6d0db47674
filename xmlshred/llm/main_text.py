"""The main text of web pages.

Each block of text gives points to the elements around it: more for long text
and for commas, fewer the more of it is links, and fewer to elements further out.
The element with most points holds the article. What else stands in the same
``main`` or in articles beside it belongs to it too; on pages that mark no article,
so do all parts that aren't mostly links. Elements that by their tag, class or id are
menus, adverts, forms and the like are left out, but forms and elements with such a
name never if they hold the article or most of the text. Readers' comments are left
out however long they are, unless the page has nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .tables import without

# A value in quotes may hold ">". A tag that never ends reaches to the end of the page, so that no part is read twice.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_RAW = frozenset("script style title textarea noscript template iframe svg math object".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BOILERPLATE = frozenset("head nav footer aside button label select menu dialog".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _TEXT_BLOCKS | _BOILERPLATE | frozenset(
    "form html body div section article main header ul ol dl table thead tbody tfoot tr figure address center details summary fieldset hgroup hr".split())
_ENDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
_BOILERPLATE_WORD = (
    r"(?:ads?|adverts?|advertisements?|advertising|banners?|breadcrumbs?|consent|cookies?|footer|gdpr|masthead|menus?|modal|"
    r"nav|navbar|navigation|newsletter|notices?|outbrain|pagination|pager|popups?|promos?|promotions?|recommended|related|share|sharing|sidebars?|"
    r"signup|social|sponsor(?:ed|s)?|subscribe|subscription|taboola|toolbar|widgets?)")
_COMMENT_WORD = r"(?:comments?|commentlist|disqus|replies|responses)"
_PLAIN_WORD = (r"(?:area|articles?|bar|body|box|buttons?|container|content|form|inner|items?|left|links?|list|main|posts?|primary|readers?|right|secondary|section|site|"
               r"text|thread|top|bottom|users?|wrap|wrapper|\d+)")


def _name_of(word: str) -> re.Pattern:
    """A whole name made of such words and plain ones alone: ``related-posts``, but not ``has-sidebar``."""
    return re.compile(rf"(?<!\S)(?:{_PLAIN_WORD}[_-]+)*{word}(?:[_-]+(?:{word}|{_PLAIN_WORD}))*(?!\S)", re.I)


_NAMED, _COMMENTS = _name_of(_BOILERPLATE_WORD), _name_of(_COMMENT_WORD)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


#: Elements nested deeper than this are read as siblings.
MAX_DEPTH = 128


class Element:
    """An element that may hold text. ``area`` is the outermost ``article`` or ``main`` around it, if any,
    and ``marked`` the innermost element around it that is a form or named as boilerplate."""

    __slots__ = ("tag", "parent", "depth", "dropped", "marked", "comments", "area", "in_article", "holds_article", "points", "links", "chars")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, named: bool = False, comments: bool = False):
        self.tag, self.parent, self.dropped, self.holds_article = tag, parent, dropped, False
        self.depth = parent.depth + 1 if parent else 0
        self.marked = self if named else parent and parent.marked
        self.comments = comments or parent is not None and parent.comments
        self.area = parent and parent.area or (self if tag in ("article", "main") else None)
        self.in_article = tag == "article" or parent is not None and parent.in_article
        self.points, self.links, self.chars = 0.0, 0, 0

    def within(self) -> Iterator[Element]:
        e = self
        while e is not None:
            yield e
            e = e.parent

    def within_marked(self) -> Iterator[Element]:
        e = self.marked
        while e is not None:
            yield e
            e = e.parent.marked


class Ahead:
    """The next match of a pattern in a page that is read forwards; each part is searched once for each pattern."""

    def __init__(self, html: str):
        self.html, self.found = html, {}

    def next(self, pattern: str, at: int) -> tuple[int, int]:
        """Where the match begins and ends; both are the page's length if there is none."""
        if pattern not in self.found or self.found[pattern][0] < at:
            m = re.compile(pattern, re.I).search(self.html, at)
            self.found[pattern] = m.span() if m else (len(self.html),) * 2
        return self.found[pattern]


def _left_out(tag: str, attributes: str, parent: Element) -> bool:
    if parent.dropped or tag in _BOILERPLATE:
        return True
    if tag == "header" and not parent.in_article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if (name == "hidden" or name == "aria-hidden" and value == "true"
                or name == "role" and value in ("complementary", "contentinfo", "search", "alert") or name == "style" and _HIDDEN.search(value)):
            return True
    return False


def _named(tag: str, attributes: str, names: re.Pattern) -> bool:
    return bool(attributes) and tag not in ("html", "body") and any(
        name.lower() in ("class", "id", "role") and names.search(value.strip("\"'")) for name, value in _ATTRIBUTE.findall(attributes))


def _without_boilerplate(blocks: list[tuple[Element, str, int]], areas: list[Element]) -> list[tuple[Element, str, int]]:
    """``blocks`` outside comments, forms and elements named as boilerplate. Comments stay if there is nothing
    else. A form or a name doesn't count if its element holds the article, or over half of the text outside
    links and isn't beside an article. Where an article is marked, a form in it stays only if it holds all."""
    # articles inside such elements are teasers, unless there are no others
    for area in [a for a in areas if not a.marked] or areas:
        for e in area.within():
            e.holds_article = True
    blocks = _without_small(blocks, bool(areas), lambda e: e.tag != "form")
    return _without_small(blocks, bool(areas), lambda e: e.tag == "form")


def _without_small(blocks: list[tuple[Element, str, int]], has_article: bool, applies: Callable[[Element], bool]) -> list[tuple[Element, str, int]]:
    half = sum(len(text) - links for _, text, links in blocks) / 2
    blocks = [b for b in blocks if not b[0].comments] or blocks
    own: dict[int, int] = {}
    for element, text, links in blocks:
        for e in element.within_marked():
            own[id(e)] = own.get(id(e), 0) + len(text) - links

    def counts(e: Element) -> bool:
        return applies(e) and not e.holds_article and (own[id(e)] <= half or has_article and (e.area is None or e.tag == "form" and own[id(e)] < 2 * half))

    return [b for b in blocks if not any(map(counts, b[0].within_marked()))]


def blocks_of(html: str) -> list[tuple[Element, str, int]]:
    """The text blocks in page order, with their element and the length of their links."""
    root = Element("", None, False)
    stack, out, parts, areas = [root], [], [], []
    linked, in_link, at, ahead = 0, False, 0, Ahead(html)

    def close() -> None:
        nonlocal parts, linked
        if parts:
            if text := " ".join("".join(parts).split()):
                out.append((stack[-1], text, linked))
            parts, linked = [], 0

    def pop_to(tag: str, within: tuple[str, ...] = ()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].dropped:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if in_link else 0

    while m := _TAG.search(html, at):
        add(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        if not m[4]:  # it never ends
            add(m[0])
            break
        ending, tag = bool(m[1]), m[2].lower()
        if tag in _RAW:
            if not ending and not m[3].endswith("/"):
                at = ahead.next(rf"</{tag}[^>]*+(?:>|\Z)", at)[1]
        elif tag == "a":
            in_link = not ending
        elif tag == "br":
            add(" ")
        elif tag in _BLOCKS:
            close()
            if ending:
                pop_to(tag)
                in_link = False
            else:
                pop_to("p", ("td", "th", "li", "div", "section", "article", "blockquote"))
                if tag in _ENDS:
                    pop_to(tag, _ENDS[tag])
                if tag not in _VOID:
                    del stack[MAX_DEPTH:]
                    stack.append(Element(tag, stack[-1], _left_out(tag, m[3], stack[-1]), tag == "form" or _named(tag, m[3], _NAMED), _named(tag, m[3], _COMMENTS)))
                    if stack[-1].area is stack[-1] and not (stack[-1].dropped or stack[-1].comments):
                        areas.append(stack[-1])
        elif not ending and tag not in _VOID and m[3] and not stack[-1].dropped:
            hidden = _left_out(tag, m[3], stack[-1])
            if hidden or _named(tag, m[3], _NAMED) or _named(tag, m[3], _COMMENTS):  # a marked inline element
                start, end = ahead.next(rf"</{re.escape(tag)}\s*+>", at)
                if start < end and (hidden or 2 * (start - at) < len(html) and ahead.next(r"<(?:article|main)\b", at)[0] >= start):
                    at = end
    add(html[at:])
    close()
    return _without_boilerplate(out, areas)


def main_text(html: str) -> str:
    """The article's text blocks, joined by empty lines; empty if the page has no text."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    seen: dict[int, Element] = {}
    for element, text, links in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1.0, links / len(text)))
        inner = element.parent if element.tag in _TEXT_BLOCKS and element.parent else element
        for depth, e in enumerate(inner.within(), 1):
            e.points += points / depth
        for e in element.within():
            e.links += links
            e.chars += len(text)
            if e.tag not in _TEXT_BLOCKS:
                seen[id(e)] = e
    # the outermost element stands for the page and can't be the best part of it unless alone
    best = max(seen.values(), key=lambda e: (e.points * (1 - e.links / max(1, e.chars)), e.depth))
    around = {id(e) for e in best.within()}
    with_articles = {id(element.area) for element, _, _ in blocks if element.in_article}

    def in_area(element: Element, text: str, links: int) -> bool:
        """For pages that mark the article: all of it, and what stands around or beside it but for lists of links."""
        area = element.area
        if area is None or area is not best.area and 2 * area.links >= area.chars:
            return False
        return element.in_article or id(area) not in with_articles or element.tag in _HEADINGS or 2 * links < len(text)

    def beside_best(element: Element, text: str, links: int) -> bool:
        for e in element.within():
            if e is best:
                return True
            if id(e) in around:  # text right in an element around the best one
                return links < 0.25 * len(text)
            if id(e.parent) in around and e.parent is not best:
                return e.links < 0.25 * max(1, e.chars)
        return False

    belongs = in_area if best.area else beside_best
    kept = [belongs(*block) for block in blocks]
    if not any(k and b[0].tag == "h1" for k, b in zip(kept, blocks)):  # the headline may stand before the article
        kept = [k or b[0].tag == "h1" for k, b in zip(kept, blocks)]
    return "\n\n".join(b[1] for k, b in zip(kept, blocks) if k)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, instead of the markup, and
    ``n_chars``, its length. Null and empty pages, and pages without text outside
    boilerplate, give an empty text. Broken markup is read as far as it goes."""
    pages = without(pages, "text", "n_chars")

    def extracted(batches):
        for batch in batches:
            texts = [main_text(h) if h else "" for h in batch.column("html").to_pylist()]
            rest = batch.drop_columns(["html"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())], [*rest.schema.names, "text"])

    schema = T.StructType([*[f for f in pages.schema.fields if f.name != "html"], T.StructField("text", T.StringType())])
    return pages.mapInArrow(extracted, schema).withColumn("n_chars", F.length("text").cast("long"))
