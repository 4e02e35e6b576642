"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, less the more of them lie in links. Content sits
where dense children add up, so the element with the greatest sum of its children's densities is chosen. The least
density on its path up to the body is the threshold for its neighbours: those at least as dense belong to the text.
Article tags only widen that choice: to the whole article around it, and to the articles beside it that hold no links.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: What an opening tag ends, if it is open.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_HOLDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",), "option": ("select",)}
#: Elements whose text is not part of the page's text.
_NO_TEXT = frozenset("button head iframe noscript object script select style svg template textarea title".split())
#: Elements that hold no main text, unless they are around all of it.
_ASIDE = frozenset("aside dialog footer form menu nav".split())
_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in an element's class or id that say the same.
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|"
    r"pager|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words that mean an aside only by themselves or among words for page parts: a share-bar is one, a share-price isn't.
_UNSURE = re.compile("share|sharing|social|related|notices?", re.IGNORECASE)
_PARTS = re.compile(
    r"\d*|ads?|area|articles?|bars?|block|bottom|box|btn|buttons?|col|column|container|content|entries|fixed|floating|footer|group|header|icons?|inline|inner|items?|left|"
    r"links?|list|main|media|menu|more|nav|network|networks|news|outer|page|pages|panel|posts?|right|row|section|sidebar|site|stories|story|tools?|top|topics|widget|wrap|wrapper",
    re.IGNORECASE,
)
#: Words for the layout of what is around a sidebar, comments and the like.
_LAYOUT = re.compile(r"(?<![^\s_-])(?:has|with|without|no)[_-]+\S+", re.IGNORECASE)
_REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)
#: Elements that are one piece of text, and so are never chosen as what holds the text.
_PIECES = frozenset("a abbr b big cite code dd dt em font h1 h2 h3 h4 h5 h6 i label li mark p q s small span strong sub sup time tr u".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _Element:
    __slots__ = ("tag", "parent", "children", "out", "aside", "replies", "named", "own", "every", "plain", "in_article", "article", "chars", "link_chars", "tags", "link_tags", "density", "total", "chosen")

    def __init__(self, tag: str, parent: _Element | None, out: bool):
        self.tag, self.parent, self.children, self.out = tag, parent, [], out
        self.aside = self.replies = self.named = False
        self.own = self.every = self.plain = self.in_article = 0
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density, self.total, self.chosen = 0.0, 0.0, False
        #: The outermost article around it or itself, or else the main element.
        self.article = parent.article if parent else None
        if tag == "article" and (self.article is None or self.article.tag == "main") or tag == "main" and self.article is None:
            self.article = self
        if parent:
            parent.children.append(self)


def _stands_aside(names: str) -> bool:
    """Whether an element's class or id says that it holds no main text."""
    if not _NAMES.search(names):
        return False
    for name in names.split():
        words = re.split("[-_]+", name)
        if _NAMES.search(" ".join(w for w in words if not _UNSURE.fullmatch(w))):
            return True
        if any(map(_UNSURE.fullmatch, words)) and all(_UNSURE.fullmatch(w) or _PARTS.fullmatch(w) for w in words):
            return True
    return False


#: Comments, other declarations, and tags: a slash, the name, the attributes and the end. Each reads on from where the last
#: one ended, and what is left open reaches to the end of the page, so no part of a page is read again and again.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![A-Za-z]))[^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)(>?)""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+""")
#: Elements whose content isn't markup, and where each ends.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("iframe", "noframes", "script", "style", "textarea", "title", "xmp")}
#: Elements nested deeper than this become neighbours, as in browsers.
_DEEPEST = 512


class _Page:
    """Builds the elements of a page, and its text as (element, block number, characters)."""

    def __init__(self, html: str):
        self.root = self.now = _Element("html", None, False)
        self.elements, self.texts, self.block = [self.root], [], 0
        self.open, self.depth, self.once = Counter(), 0, set()
        at, end = 0, len(html)
        while m := _MARKUP.search(html, at):
            self._text(html[at : m.start()])
            at = m.end()
            if not m[4]:  # no tag, or one without an end
                continue
            tag = m[2].lower()
            if m[1]:
                self._end(tag)
                continue
            self._start(tag, m[3])
            if tag in ("svg", "math") and m[3].endswith("/"):
                self._end(tag)
            elif tag in _RAW:
                closing = _RAW[tag].search(html, at)
                stop = closing.start() if closing else end
                self._text(html[at:stop])
                at = stop
        self._text(html[at:])

    def _pop(self) -> None:
        self.open[self.now.tag] -= 1
        self.depth -= 1
        self.now = self.now.parent

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        """Close the innermost open element of these tags, unless one of `within` is open inside it."""
        if not any(self.open[tag] for tag in tags):
            return
        at = self.now
        while at.tag not in tags:
            if at.tag in within:
                return
            at = at.parent
        while self.now is not at.parent:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body"):
            if tag == "html" or tag in self.once:
                return
            self.once.add(tag)
        if tag in _BLOCKS:
            self.block += 1
            self._close(("p",), ("table", "div", "section", "article", "blockquote", "li"))
        if tag in _ENDS:
            self._close(_ENDS[tag], _HOLDS[tag])
        if tag in _VOID or tag in ("td", "th"):
            self.texts.append((self.now, self.block, " " if tag in ("br", "td", "th") else ""))
        if tag in _VOID:
            self.now.tags += 1
            return
        given = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in reversed(list(_ATTRIBUTE.finditer(attributes)))}
        names = _LAYOUT.sub(" ", f"{given.get('class', '')} {given.get('id', '')}")
        header = tag == "header" and self.now.article is None  # a page's header, but not an article's
        if self.depth == _DEEPEST:
            self._pop()
        self.now = _Element(tag, self.now, self.now.out or tag in _NO_TEXT or "hidden" in given)
        self.open[tag] += 1
        self.depth += 1
        self.now.named, self.now.replies = _stands_aside(names), bool(_REPLIES.search(names))
        self.now.aside = tag in _ASIDE or header or given.get("role", "").lower() in _ROLES or self.now.named and tag not in ("html", "body", "article", "main")
        self.elements.append(self.now)

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.block += 1
        if tag not in ("html", "body"):
            self._close((tag,), ("table",) if tag in ("p", "li", "b", "i", "a", "span") else ())

    def _text(self, data: str) -> None:
        if data and not self.now.out:
            data = unescape(data)
            self.texts.append((self.now, self.block, data))
            self.now.own += 0 if data.isspace() else len(data)


def _leave_out(elements: list[_Element]) -> None:
    """Leave out what stands aside, but not an element around the page's article or around most of its unlinked text.

    Such an element holds more text than all that stands in no aside. If an article stands in none, a longer footer or
    notice is still no text of the page. Readers' comments are left out unless the article is in them and nothing outside.
    """
    free = total = free_article = 0
    within, linked = set(), set()
    for e in elements:
        if e.aside or e.parent in within:
            within.add(e)
        if e.tag == "a" or e.parent in linked:
            linked.add(e)
        e.every = e.plain = 0 if e.out or e in linked else e.own
        total += e.every
        free += 0 if e in within else e.every
        free_article += 0 if e in within or not e.article else e.every
    for e in reversed(elements):
        if e.tag in ("article", "main") and not e.named:
            e.in_article = e.plain
        if e.aside:
            most = not free_article and e.plain > free and 2 * e.every > total
            e.aside = not (most or e.in_article > free) or e.replies and (free > 0 or not e.in_article)
        if e.parent:
            e.parent.every += e.every
            if not e.aside:
                e.parent.plain, e.parent.in_article = e.parent.plain + e.plain, e.parent.in_article + e.in_article
    for e in elements:
        e.out |= e.aside or e.parent is not None and e.parent.out


def _measure(elements: list[_Element]) -> None:
    """Fill in the counts, densities and density sums, from the innermost elements outwards."""
    for e in reversed(elements):
        e.chars += e.own
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.parent and not e.out:
            up = e.parent
            up.chars, up.tags = up.chars + e.chars, up.tags + e.tags + 1
            up.link_chars, up.link_tags = up.link_chars + e.link_chars, up.link_tags + e.link_tags
    page = elements[0]
    linked = page.link_chars / max(page.chars, 1)
    for e in elements:
        if e.out or not e.chars:
            continue
        tags, links, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
        base = math.log(e.chars / max(e.chars - e.link_chars, 1) * e.link_chars + linked * e.chars + math.e)
        e.density = e.chars / tags * max(math.log(e.chars / links * tags / link_tags), 0.0) / max(math.log(base), 1.0)
        e.total += e.density * e.own / e.chars  # text that stands in no child
        if e.parent:
            e.parent.total += e.density


def _choose(elements: list[_Element]) -> None:
    """Mark the elements that hold the main text."""
    inside = [e for e in elements if not e.out]
    best = max((e for e in inside if e.tag not in _PIECES), key=lambda e: (e.total, e.density))
    while inner := [c for c in best.children if not c.out and c.tag not in _PIECES and c.density > 0.8 * best.total]:
        best = inner[0]  # nearly all of the sum is this child's, and the others are its neighbours
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    if best.article and best.article.tag == "article":
        path = path[path.index(best.article) :]
    path[0].chosen = True
    for inner, e in zip(path, path[1:]):
        heads = False
        for child in reversed([c for c in e.children if not c.out and c.chars]):
            part = path[0].tag == child.tag == "article" and not child.link_chars
            headed = heads and child.tag in _HEADINGS  # the heading of what follows
            child.chosen |= child is not inner and (child.density >= threshold > 0 or part or headed)
            heads = child.chosen or child is inner
    for e in inside:
        e.chosen |= e.parent is not None and e.parent.chosen


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, joined by empty lines."""
    if not html:
        return ""
    page = _Page(html)
    _leave_out(page.elements)
    _measure(page.elements)
    _choose(page.elements)
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if element.chosen and not element.out:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row: the page's main text.

    pages has page_id (long), url and html; other columns are not read. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and readers' comments are left out. Character references are decoded, and white
    space inside a block becomes one space. A null or empty html, or one without text, gives an empty text. Null ids
    and urls stay null, repeated rows are extracted each, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
