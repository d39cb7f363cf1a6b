"""Read the blocks of text in a web page, with the elements around them.

Pages are read as browsers do: elements whose end tag may be left out end by themselves, a quote opens an
attribute's value only after an equals sign, and unknown elements are part of the line that they stand in.
A quoted value that never ends is taken to end with its tag.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

#: Elements that hold no article text: those that end a block, and those inside a line.
DROPPED = frozenset("head title nav menu header footer aside form dialog noscript template fieldset".split())
DROPPED_INLINE = frozenset("svg canvas object audio video iframe button select textarea label".split())
#: Class names and ids that mark such an element.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navigation navbar menu breadcrumb "
    "breadcrumbs header footer sidebar aside widget cookie cookies consent notice alert popup modal newsletter subscribe "
    "signup login share sharing social comment comments disqus replies related recommended".split()
)
#: Words that such a name may be joined with, as in site-nav, ad-slot or comment_list.
PLAIN_PARTS = frozenset(
    "site page main global primary secondary top bottom left right inner outer fixed sticky mobile list slot box bar wrapper "
    "wrap container block area unit section links item items panel region form thread feed text".split()
)
#: Those of them that also mark a section inside an article.
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end a line of text; all others stand in it.
BLOCKS = HEADINGS | DROPPED | frozenset(
    "html body main article section search address blockquote center details summary div dl dt dd figure figcaption hgroup hr "
    "legend li ol ul p pre listing table caption colgroup thead tbody tfoot tr td th optgroup option frameset".split()
)
VOID = frozenset("hr meta link base".split())

#: Blocks that a paragraph may hold: none, so the start of another block ends it, but for table parts and page elements.
_ENDS_P = BLOCKS - frozenset("html head body title caption colgroup thead tbody tfoot tr td th optgroup option legend noscript template".split())
#: Elements that an end tag or an implied end inside them cannot close over.
_SCOPE = frozenset("html table td th caption template object".split())
_ROWS = frozenset(("table", "template"))
_GROUPS = frozenset("thead tbody tfoot caption colgroup".split())
#: For the start of an element: the open elements that it ends, and where the search for them stops.
_ENDS = {
    "li": (frozenset(("li",)), _SCOPE | {"ul", "ol", "menu"}),
    "dt": (frozenset(("dt", "dd")), _SCOPE | {"dl"}),
    "dd": (frozenset(("dt", "dd")), _SCOPE | {"dl"}),
    "td": (frozenset(("td", "th", "caption")), _ROWS | {"tr"}),
    "th": (frozenset(("td", "th", "caption")), _ROWS | {"tr"}),
    "tr": (frozenset(("tr", "caption", "colgroup")), _ROWS),
    **{group: (_GROUPS, _ROWS) for group in _GROUPS},
    "option": (frozenset(("option",)), _SCOPE | {"select"}),
    "body": (frozenset(("head",)), frozenset()),
}
_IN_HEAD = frozenset("title meta link base style script noscript template".split())

_VALUE = r"\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+"
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|xmp|noembed|noframes)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:{_VALUE})?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(rf"([^\s/>=]++)(?:\s*+=\s*+({_VALUE}))?+")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[^\x00-\x7F]+")
_ARTICLE = re.compile(r"<article\b", re.IGNORECASE)


@dataclass(frozen=True)
class Block:
    """A block of text, the path of elements to it, and whether a template text may stand there.

    ``region`` is the article or main element that it is in, if any. ``around`` has the full path and the
    position on the page of each element that the block is in.
    """

    path: str
    text: str
    region: str
    named: bool
    around: tuple[tuple[str, int], ...] = ()


@dataclass(eq=False)
class _Element:
    """An open element: its name in the path, whether it is to be dropped, and whether an article is in it."""

    tag: str
    name: str
    place: tuple[str, int]
    dropped: bool
    holds_article: bool = False


def _names(attributes: str) -> list[str]:
    """The class names and ids among a tag's attributes."""
    if "class" not in attributes.lower() and "id" not in attributes.lower():
        return []
    found = ((name.lower(), value) for name, value in _ATTRIBUTE.findall(attributes))
    return [n for name, value in found if name in ("class", "id") for n in value.strip("\"'").split()]


def _marks(name: str, marks: frozenset[str]) -> bool:
    """Whether a class name or id is one of ``marks``, alone or joined with plain words only."""
    if name.lower() in marks:
        return True
    parts = {p.lower() for p in _NAME_PARTS.findall(name)}
    return not marks.isdisjoint(parts) and all(p in marks or p in PLAIN_PARTS or p.isdigit() for p in parts)


def _is_dropped(tag: str, names: list[str], in_article: bool) -> bool:
    """Whether an element's tag, or one of its class names and ids, marks it as no part of an article."""
    if tag in DROPPED:
        return True
    if tag in ("html", "body", "main") or tag in HEADINGS:
        return False
    marks = COMMENT_NAMES if tag == "article" or (tag == "section" and in_article) else DROPPED_NAMES
    return any(_marks(n, marks) for n in names)


def _end_of(page: str, tag: str, at: int) -> int | None:
    """Where the element ends whose start tag ends at ``at``; None if it never does."""
    depth = 1
    for m in _MARKUP.finditer(page, at):
        if (m["tag"] or "").lower() == tag and not (tag == "svg" and m["attributes"].endswith("/")):
            depth += -1 if m["end"] else 1
            if not depth:
                return m.end()
    return None


def _close(open_tags: list[_Element], tags: frozenset[str], stops: frozenset[str]) -> None:
    """End the innermost open element of ``tags``, with all in it, unless one of ``stops`` is in between."""
    for k in range(len(open_tags) - 1, -1, -1):
        if open_tags[k].tag in tags:
            del open_tags[k:]
            return
        if open_tags[k].tag in stops:
            return


def _start(open_tags: list[_Element], tag: str) -> None:
    """End the open elements that cannot hold an element of this kind."""
    if tag not in _IN_HEAD:
        _close(open_tags, frozenset(("head",)), frozenset(("body",)))
    if tag in _ENDS:
        _close(open_tags, *_ENDS[tag])
    if tag in _ENDS_P:
        _close(open_tags, frozenset(("p",)), _SCOPE)
    if tag in HEADINGS and open_tags and open_tags[-1].tag in HEADINGS:
        open_tags.pop()


def _pieces(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """The text before each tag that ends a block, and that tag; last the rest of the page."""
    line, at = [], 0
    while m := _MARKUP.search(page, at):
        line.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in BLOCKS:
            yield "".join(line), m
            line = []
        elif tag == "br":
            line.append(" ")
        elif tag and not m["end"] and (tag in DROPPED_INLINE or any(_marks(n, DROPPED_NAMES) for n in _names(m["attributes"]))):
            if not (tag == "svg" and m["attributes"].endswith("/")):
                at = _end_of(page, tag, at) or at
    yield "".join([*line, page[at:]]), None


def blocks(page: str | None) -> list[Block]:
    """A page's blocks in order, without those in elements that hold no article text.

    An element to be dropped may hold the article itself, like a form around the whole page. If such
    elements have more of the text in articles than is left without them, they are kept.
    """
    page = page or ""
    found: list[tuple[Block, list[_Element]]] = []  # with the elements around it that are to be dropped
    open_tags: list[_Element] = []
    article_tag = "article" if _ARTICLE.search(page) else "main"
    for line, m in _pieces(page):
        text = " ".join(html.unescape(line).split())
        if text:
            if open_tags and open_tags[-1].tag == "head":
                open_tags.pop()  # a head holds no text
            tags = {t.tag for t in open_tags}
            region = next((r for r in ("article", "main") if r in tags), "")
            path, own = "/".join(t.name for t in open_tags[-6:]), open_tags[-1].name if open_tags else ""
            found.append((Block(path, text, region, "." in own, tuple(t.place for t in open_tags)), [t for t in open_tags if t.dropped]))
        if m is None:
            break
        tag = m["tag"].lower()
        if m["end"]:
            _close(open_tags, HEADINGS if tag in HEADINGS else frozenset((tag,)), _SCOPE - {tag})
            continue
        _start(open_tags, tag)
        if tag in VOID:
            continue
        names = _names(m["attributes"])
        dropped = _is_dropped(tag, names, any(t.tag == article_tag for t in open_tags))
        if tag in ("article", "main") and not dropped:
            for t in open_tags:
                t.holds_article = True
        words = sorted({w for n in names for w in re.findall("[a-z]+", n.lower())})
        name = ".".join([tag, *words])
        path = f"{open_tags[-1].place[0]}/{name}" if open_tags else name
        open_tags.append(_Element(tag, name, (path, m.start()), dropped))
    left = sum(len(b.text) for b, around in found if b.region and not around)
    held = sum(len(b.text) for b, around in found if b.region and around and all(t.holds_article for t in around))
    return [b for b, around in found if not around or (held > left and all(t.holds_article for t in around))]
