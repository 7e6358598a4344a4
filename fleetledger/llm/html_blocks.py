"""Parse an HTML page into text blocks and their enclosing elements. Malformed markup is tolerated."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Hashable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate

import xxhash

# HTML elements grouped by how they affect text flow.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("html head body".split())
CONTAINER_TAGS = frozenset("article center div form main section table td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
# Maps each start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog disqus foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Keywords indicating that a class name describes the layout or topic, as in `has-sidebar` or `tag-social`.
QUALIFIERS = frozenset("category has no tag with without".split())
# Keywords indicating that a header belongs to the article, as in `entry-header`.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"""|(script|style|title|textarea|noscript|iframe(?![^>]*["'\s]/>))(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|(?<!\d)\d\d?(?!\d)")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(\d{9,})")


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning the text runs from `start` to `end`. `path` is a hash of its normalised DOM path.

    `furniture` holds the markers that identify it as boilerplate, if any.
    """

    tag: str
    path: int
    classes: str
    furniture: frozenset[str]
    start: int
    end: int = 0

    @property
    def family(self) -> Hashable:
        """Grouping key for split content: sections, or elements with identical classes, on the same path."""
        return (
            (self.path, self.classes) if self.classes or self.tag == "section" else self
        )

    def holds(self, other: Element | None) -> bool:
        return other is not None and self.start <= other.start and other.end <= self.end


@dataclass(slots=True)
class Run:
    """Text between two tags. Runs with the same `block` number belong to one text block."""

    text: str
    block: int
    linked: bool
    prose: bool


class Page:
    """A parsed page with its text `runs` and its `containers`, outermost first. Boilerplate text is cleared."""

    def __init__(self, html: str):
        self.runs: list[Run] = []
        self._elements = [Element("body", 0, "", frozenset(), 0)]
        self._open = self._elements[:]
        self._depths: Counter[str] = Counter()
        self._block = self._prose_depth = 0
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if tag and (tag := tag.lower()) not in IMPLIED_TAGS:
                self._block += tag not in INLINE_TAGS
                if closing:
                    self._close(tag)
                elif (
                    tag not in VOID_TAGS
                    and not attributes.endswith(('"/', "'/", " /"))
                    and attributes != "/"
                ):
                    self._start(tag, attributes)
        self._add_text(html[position:])
        for element in self._open:
            element.end = len(self.runs)
        self._blank_furniture()
        self.containers = [
            self._elements[0],
            *(e for e in self._elements if e.tag in CONTAINER_TAGS),
        ]
        self.headlines = [element for element in self._elements if element.tag == "h1"]

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _OVERLONG_REFERENCE.sub(
                    lambda match: "&#0" + match[1].lstrip("0")[:8], text
                )
            )
        if text:
            self.runs.append(
                Run(text, self._block, self._depths["a"] > 0, self._prose_depth > 0)
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._close("a")
            if _is_named_anchor(attributes):
                return
        elif (
            tag in CONTAINER_TAGS or tag in PROSE_TAGS or tag in IMPLICITLY_CLOSED_TAGS
        ):
            self._close_paragraph()
        while self._open[-1].tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        path_segment, classes, boilerplate_markers = _describe_element(
            tag, attributes, self._depths["article"] > 0
        )
        if tag in INLINE_TAGS and (self._depths["pre"] or self._depths["code"]):
            # Inside code, class names such as `comment` come from syntax highlighting.
            boilerplate_markers &= {"hidden"}
        parent_path = self._open[-1].path
        path = (
            parent_path
            if tag in INLINE_TAGS
            else xxhash.xxh64_intdigest(path_segment.encode(), parent_path) >> 1
        )
        self._open.append(
            Element(tag, path, classes, boilerplate_markers, len(self.runs))
        )
        self._elements.append(self._open[-1])
        self._depths[tag] += 1
        self._prose_depth += tag in PROSE_TAGS

    def _close_paragraph(self) -> None:
        if (
            self._depths["p"]
            and next(e.tag for e in reversed(self._open) if e.tag not in INLINE_TAGS)
            == "p"
        ):
            self._close("p")

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            element = self._open.pop()
            element.end = len(self.runs)
            self._depths[element.tag] -= 1
            self._prose_depth -= element.tag in PROSE_TAGS

    def _blank_furniture(self) -> None:
        """Clear boilerplate text, skipping wrappers that contain most of the text and the page's landmark element.

        If the landmark is a headline, its enclosing article and its header inside `main` are kept regardless of size.
        """
        offsets = [0, *accumulate(len(run.text.strip()) for run in self.runs)]
        article = next((e for e in self._elements if e.tag == "article"), None)
        landmark = next(
            (e for e in reversed(self._elements) if e.tag in ("main", "h1")), article
        )
        main = next((e for e in self._elements if e.tag == "main"), None)
        headline = landmark if landmark and landmark.tag == "h1" else None
        cleared_until = 0
        for element in self._elements:
            if not element.furniture or element.end <= cleared_until:
                continue
            has_most_text = (
                2 * (offsets[element.end] - offsets[element.start]) > offsets[-1]
            )
            if (
                has_most_text
                and element.tag in CONTAINER_TAGS
                and element.holds(landmark)
            ):
                continue
            is_main_header = (
                element.furniture == {"header"} and main and main.holds(element)
            )
            is_main_article = element.tag in ("article", "main") and element in (
                article,
                main,
            )
            if (is_main_header or is_main_article) and element.holds(headline):
                continue
            for run in self.runs[element.start : element.end]:
                run.text = ""
            cleared_until = element.end


@lru_cache(maxsize=4096)
def _describe_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, str, frozenset[str]]:
    """Return an element's DOM path segment, classes and boilerplate markers.

    An article's own header is not boilerplate, and a heading's id is ignored because it only repeats the heading text.
    The segment omits what varies between pages of one template: long numbers and qualified class names. It falls back
    to the id or role if there are no classes.
    """
    attrs = _values(attributes)
    role = attrs.get("role", "")
    element_id = "" if tag in HEADING_TAGS else attrs.get("id", "")
    classes = _tokenize_attribute(attrs.get("class", ""))
    id_and_role = _tokenize_attribute(f"{element_id} {role}")
    markers = {
        word for name in classes | id_and_role for word in name
    } & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
    if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
        markers.add("hidden")
    if role == "search":
        markers.add("form")
    if (
        in_article
        or tag in PROSE_TAGS
        or any("header" in name and name[0] in ARTICLE_KEYWORDS for name in classes)
    ):
        markers.discard("header")
    names = classes or {tuple(filter(str.isalpha, name)) for name in id_and_role}
    return (
        ".".join([tag, *sorted(map("-".join, names))]),
        attrs.get("class", ""),
        frozenset(markers),
    )


def _is_named_anchor(attributes: str) -> bool:
    """Return whether an `a` element is a named anchor rather than a link."""
    return "href" not in attributes.lower() and not _values(
        attributes
    ).keys().isdisjoint(("name", "id"))


def _values(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _tokenize_attribute(attribute: str) -> set[tuple[str, ...]]:
    names = (
        tuple(map(str.lower, _NAME_WORD.findall(name))) for name in attribute.split()
    )
    return {name for name in names if name and QUALIFIERS.isdisjoint(name)}
