"""The main text of one web page, by points that paragraphs pass to the elements around them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

#: Elements that start a new block of text; all others run within a line.
BLOCKS = set(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section
    select summary table tbody td tfoot th thead title tr ul""".split()
)
#: Elements that hold nothing.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup; it never counts as text.
RAW = set("script style noscript template textarea iframe noembed noframes svg math title xmp".split())
#: Elements that are never part of an article.
ASIDE = set("nav aside footer form dialog menu search select button object audio video canvas map".split())
ROLES = set("navigation banner complementary contentinfo search dialog alert alertdialog menu menubar toolbar".split())
#: What an open element ends by starting, besides a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
#: Elements that are a paragraph themselves, so that their points go to the element around them.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption summary td th address".split())
#: Names and classes of what surrounds an article.
AROUND = re.compile(
    r"(ads?|nav|side|aside|skip)$|advert|banner|breadcrumb|comment|consent|cookie"
    r"|discuss|disqus|dialog|foot|gdpr|login|masthead|menu|modal|navi|navbar|newsletter|notice|notif|outbrain|pager"
    r"|pagination|popup|promo|rail|recommend|related|repl(y|ies)|respond|search|share|sharing|sidebar|signup|social|sponsor"
    r"|subscri|taboola|teaser|toolbar|widget"
)
#: First parts of a class that names the header of a site, not that of an article.
SITE = {"header", "site", "top", "global"}
#: Parts of a class that speak of something that is not there, or beside it.
BESIDE = {"no", "has", "with", "without", "and"}

ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?|[^>]""")
NAME = re.compile(r"[a-zA-Z][^\s/>]*")
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: Element | None
    article: bool  # stands in an article
    around: bool  # surrounds the article, or stands in something that does
    named: bool = False  # only its name or class says so
    chars: int = 0
    linked: int = 0
    points: float = 0.0
    kept: bool = False


def surrounds(names: str) -> bool:
    """True if a class or id names a menu, an advert or something else beside the article."""
    for name in names.split():
        parts = [x.lower() for x in PART.findall(name)]
        if not parts or BESIDE & set(parts):
            continue
        if AROUND.match(parts[0]) or AROUND.match(parts[-1]) or parts[-1] == "header" and parts[0] in SITE:
            return True
    return False


def _attributes(html: str, at: int) -> tuple[dict[str, str], int]:
    """Attributes of a tag from ``at`` on, and where the tag ends; -1 if it never does."""
    end = html.find(">", at)
    if end < 0 or end == at:
        return {}, end
    found: dict[str, str] = {}
    while at < len(html) and html[at] != ">":
        m = ATTRIBUTE.match(html, at)
        if m[1]:
            found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
        at = m.end()
    return (found, at) if at < len(html) else (found, -1)


class Page:
    """Reads a page once, into elements and blocks of text."""

    def __init__(self, html: str):
        self.elements = [Element("", None, False, False)]
        self.blocks: list[tuple[Element, str]] = []
        self._open, self._number = [self.elements[0]], Counter()
        self._text: list[str] = []
        self._linked, self._link = 0, 0  # characters of the block in links; open elements when the link began
        self._read(html)
        self._end_block()

    def _read(self, html: str) -> None:
        at = 0
        while (start := html.find("<", at)) >= 0:
            self._add(html[at:start])
            closing = html.startswith("/", start + 1)
            name = NAME.match(html, start + 1 + closing)
            if name:
                tag = name[0].lower()
                attributes, end = _attributes(html, name.end())
                if end < 0:
                    return
                at = end + 1
                if closing:
                    self._close(tag)
                elif tag in RAW:
                    at = self._skip(html, tag, at)
                else:
                    self._start(tag, attributes)
            elif html.startswith("!--", start + 1):
                end = html.find("-->", start + 2)
                if end < 0:
                    return
                at = end + 3
            elif closing or html[start + 1 : start + 2] in ("!", "?"):
                end = html.find(">", start)
                if end < 0:
                    return
                at = end + 1
            else:
                self._add("<")
                at = start + 1
        self._add(html[at:])

    def _skip(self, html: str, tag: str, at: int) -> int:
        """The end of an element without markup; one that is never closed takes the rest of the page."""
        end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, at)
        return end.start() if end else len(html)

    def _add(self, text: str) -> None:
        if text:
            self._text.append(text)
            if self._link:
                self._linked += len(text)

    def _end_block(self) -> None:
        if not self._text:
            return
        raw = "".join(self._text)
        text = " ".join((unescape(raw) if "&" in raw else raw).split())
        if text:
            own = self._open[-1]
            self.blocks.append((own, text))
            own.chars += len(text)
            own.linked += len(text) * self._linked // len(raw)
        self._text, self._linked = [], 0

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a":
            self._link = len(self._open) if "href" in attributes else 0
        if tag == "br":
            self._add(" ")
        if tag not in BLOCKS and tag not in ASIDE:
            return
        self._end_block()
        if self._open[-1].tag == "p":
            self._pop()
        while self._open[-1].tag in ENDS.get(tag, ()):
            self._pop()
        if tag in VOID:
            return
        above = self._open[-1]
        role = attributes.get("role", "").lower()
        apart = tag in ASIDE or role in ROLES or "hidden" in attributes or attributes.get("aria-hidden") == "true"
        apart = apart or "display:none" in attributes.get("style", "").replace(" ", "").lower()
        apart = apart or tag == "header" and not above.article
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        named = tag not in ("html", "body", "main") and surrounds(names) and not (above.article and names.strip() == "header")
        own = Element(tag, above, above.article or tag in ("article", "main"), above.around or apart, named)
        self.elements.append(own)
        self._open.append(own)
        self._number[tag] += 1

    def _pop(self) -> None:
        self._number[self._open.pop().tag] -= 1
        if self._link > len(self._open):
            self._link = 0

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._link = 0
        elif self._number[tag]:
            self._end_block()
            while self._open[-1].tag != tag:
                self._pop()
            self._pop()


def _density(element: Element) -> float:
    return element.linked / element.chars if element.chars else 0.0


def _leave_out(elements: list[Element]) -> None:
    """Spread what is told by names and classes, unless the element holds the article itself."""
    holds = set()
    for e in elements:
        if e.tag in ("article", "main") and not e.around and not e.named:
            while e and e not in holds:
                holds.add(e)
                e = e.parent
    for e in elements[1:]:
        e.around = e.around or e.parent.around or e.named and e not in holds


def _best(page: Page) -> Element | None:
    """The element with most points, given that links count against it."""
    for own, text in page.blocks:
        if own.around:
            continue
        points = text.count(",") + min(len(text) / 100, 3) + (len(text) >= 25)
        above = own.parent if own.tag in PARAGRAPHS else own
        for level in range(5):
            if above is None:
                break
            above.points += points / (1, 2, 6, 9, 12)[level]
            above = above.parent
    for e in reversed(page.elements[1:]):
        if not e.around:
            e.parent.chars += e.chars
            e.parent.linked += e.linked
    scored = [(e.points * (1 - _density(e)), e) for e in page.elements if e.points]
    return max(scored, key=lambda x: x[0])[1] if scored else None


def _belongs(e: Element, best: Element) -> bool:
    """True for a sibling of the best element that reads like a part of the same text."""
    if e.around or not e.chars:
        return False
    if e.tag in PARAGRAPHS or e.tag in ("ul", "ol", "dl", "table", "figure"):
        return _density(e) < 0.3
    return e.points * (1 - _density(e)) >= 0.2 * best.points * (1 - _density(best))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, with an empty line between them.

    Every block of text gives points for its length and commas to the elements
    around it, fewer the farther they are; an element full of links loses them.
    The element with most points is kept whole, or the article that it stands
    in, with those siblings that read like it. Menus, adverts and the like are
    left out by their elements, roles and class names. A page without text, and
    null, give an empty text.
    """
    page = Page(html or "")
    _leave_out(page.elements)
    best = _best(page)
    if best is None:
        return ""
    above = best
    while above and above.tag != "article":
        above = above.parent
    best = above or best
    for e in page.elements:
        parent = e.parent
        e.kept = e is best or parent is not None and (parent.kept or parent is best.parent and _belongs(e, best))
    return "\n\n".join(text for own, text in page.blocks if own.kept and not own.around)
